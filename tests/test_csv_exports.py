"""Crawler CSV exports with awkward text read back exactly."""

import csv
import os
import tempfile

from seoframe.operators import master as M
from seoframe.sources.tables import read_export_csvs

# Made-up export lines for the test: quotes, a newline, padding, an empty cell and 'NA'.
ROWS = [
    ("https://shop.example/es/1-a.html", 'Say "hi", then\nleave'),
    ("https://shop.example/es/2-b.html", "  padded  "),
    ("https://shop.example/es/3-c.html", ""),
    ("https://shop.example/es/1-a.html", "NA"),
]


def test_exports_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    with open(os.path.join(folder, "page_titles_over_60_characters.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["Address", "Title 1", "Indexability"])
        for addr, title in ROWS:
            w.writerow([addr, title, "Indexable"])
    df = read_export_csvs(spark, folder)
    got = [(r["address"], r["title_1"], r["line_no"]) for r in df.orderBy("line_no").collect()]
    assert got == [(a, t, i) for i, (a, t) in enumerate(ROWS, 1)]
    master = {r["url"]: r for r in M.build_master(df, spark.createDataFrame(
        [], "lang string, url_norm string, label string, type string")).collect()}
    # the first non-blank title wins, unstripped; 'NA' stays text
    assert master["https://shop.example/es/1-a.html"]["title"] == 'Say "hi", then\nleave'
    assert master["https://shop.example/es/2-b.html"]["title"] == "  padded  "
    assert master["https://shop.example/es/3-c.html"]["title"] == ""
    assert master["https://shop.example/es/1-a.html"]["issue"] == "title_too_long"
