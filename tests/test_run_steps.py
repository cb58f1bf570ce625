"""Steps of the metadata job that write, stop or ask again."""

import pytest

from seoframe.operators import markup
from seoframe.operators.validate import ValidationFailed
from seoframe.plans import metadata
from seoframe.sources.tables import read_snapshot, read_table


def test_second_purge_finds_nothing(spark, sf001, tmp_path):
    work = str(tmp_path)
    exports = read_table(spark, sf001, "crawl_exports")
    expected = exports.where("contains(address, '/blog/')").count()
    first = {r[0]: r[1] for r in metadata.purge_report(spark, sf001, dry_run=False, work_dir=work).collect()}
    assert first["crawl_exports"] == expected > 0 and first["total"] == expected + first["master"]
    assert read_snapshot(spark, f"{work}/crawl_exports").count() == exports.where("address is null").count() + \
        exports.where("not contains(address, '/blog/')").count()
    again = metadata.purge_report(spark, sf001, dry_run=False, work_dir=work).collect()
    assert {r["n_matched"] for r in again} == {0}


def test_only_failed_titles_are_asked_again(spark, sf001):
    # made-up answers: a title of the right length, or one that is too short
    def model(prompt):
        return "t" * (40 if len(prompt) % 2 else 5)

    rows = metadata.batch_generate_replies(spark, sf001, model_fn=model).collect()
    first = {r["url"]: len(r["response"]) for r in rows if r["attempt"] == 1}
    second = [r["url"] for r in rows if r["attempt"] == 2]
    assert first and sorted(second) == sorted(url for url, size in first.items() if size == 5)


def test_refresh_saves_logs_and_stops_on_invalid_proposals(spark, sf001, tmp_path):
    work = str(tmp_path)
    with pytest.raises(ValidationFailed):
        metadata.metadata_refresh(spark, sf001, work, stop_if_invalid=True)
    assert read_snapshot(spark, f"{work}/review_sample").count() > 0
    assert read_snapshot(spark, f"{work}/outbox") is None
    metadata.metadata_refresh(spark, sf001, work)
    logs = {log: read_snapshot(spark, f"{work}/log_{log}") for log in ("ok", "error")}
    assert all(rows.where(f"log != '{log}'").count() == 0 for log, rows in logs.items())
    assert sum(rows.count() for rows in logs.values()) == read_snapshot(spark, f"{work}/plan").count()


def test_merging_fetches_again_changes_nothing(spark, sf001, tmp_path):
    fetches = read_table(spark, sf001, "crawl_pages")
    halves = [fetches.where(f"pmod(hash(page_url, fetched_at), 2) = {k}") for k in (0, 1)]
    for part in (*halves, halves[0]):
        merged = markup.merge_crawl_fetches(spark, part, str(tmp_path))
    assert merged.exceptAll(markup.latest_fetches(fetches.dropDuplicates(["page_url", "fetched_at"]))).count() == 0
