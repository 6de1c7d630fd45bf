"""Check that Python worker memory use during parsing is independent of the page count per task."""

import pyarrow as pa
from pyspark.sql import functions as F

from yardbook.operators import html
from yardbook.runtime import MAX_PYTHON_BATCH_BYTES


def test_large_pages_are_yielded_in_separate_chunks():
    page = "<p>" + "x" * html._CHARACTERS_PER_CHUNK
    texts = pa.array([page, page, None, "<p>"])
    selector_modes = pa.array(
        [[("p", 0)]] * len(texts), pa.map_(pa.string(), pa.int32())
    )
    assert [len(chunk) for chunk in html._parse_in_chunks(texts, selector_modes)] == [
        1,
        1,
        2,
    ]


def test_arrow_batch_size_is_capped_regardless_of_session_config(spark, set_conf):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    set_conf({"spark.sql.execution.arrow.maxBytesPerBatch": "256m"})
    html_col = F.concat(F.lit("<p>"), "id", F.repeat(F.lit("x"), 100_000)).alias("html")
    pages_df = spark.range(200, numPartitions=1).select(html_col)
    parsed_df = html.parse_pages(pages_df, {"p": html.Reading.TEXT})
    assert parsed_df.filter("html = '<p>' || array_join(page.texts, '')").count() == 200
    (largest_batch_bytes,) = (
        pages_df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()
    )
    assert largest_batch_bytes < 2 * MAX_PYTHON_BATCH_BYTES
