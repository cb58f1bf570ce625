"""Documents reach the shop once, however often the results are read."""

import os

from seoframe.operators import markup
from seoframe.plans import metadata


def test_each_document_is_sent_once(spark, sf001, tmp_path):
    log = str(tmp_path / "sent")

    def send(resource, resource_id, xml):
        with open(log, "a") as file:
            file.write(f"{resource}:{resource_id}\n")
        return 200, ""

    result = metadata.recorded_write_results(spark, sf001, send_fn=send)
    result.count()
    result.groupBy("status").count().collect()
    sent = open(log).read().split() if os.path.exists(log) else []
    assert sent and len(sent) == len(set(sent))


def test_mean_rating_is_rounded_once(spark):
    feed = spark.createDataFrame(
        [(1, "es", "https://shop.example/1", "N", "A", None, None, None, "EUR", True, "used", None)],
        "product_id long, lang string, page_url string, name string, author string, image_url string, "
        "description string, price decimal(18,2), currency string, in_stock boolean, condition string, updated_at timestamp")
    feed = feed.fillna({"page_url": ""}).selectExpr("* except (updated_at)", "timestamp'2026-01-01' as updated_at")
    # 1001 ratings with the sum 4054: the mean is 4.04995
    ratings = [5] * 50 + [4] * 951
    reviews = spark.createDataFrame([(1, r) for r in ratings], "product_id long, rating int")
    text = str(markup.product_jsonld(feed, reviews).first().asDict())
    assert "4.0" in text and "4.1" not in text
