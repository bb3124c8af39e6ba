"""The label map of every valid line, exploded, is exactly the structured archive."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark
from logpulse.plans import from_tables as jobs


def test_label_map_explodes_to_the_structured_archive(spark):
    folder = data_dir("odd")
    keyed = jobs.with_row_key(spark, folder).select("src_topic", "src_partition", "src_offset",
                                                    "line_no", "row_key")
    maps = jobs.label_value_map(spark, folder).join(keyed, ["src_topic", "src_partition",
                                                            "src_offset", "line_no"])
    cells = maps.select("row_key", F.lit("info").alias("family"),
                        F.explode("fields").alias("qualifier", "value"))
    archive = jobs.structured_archive_job(spark, folder)
    assert rows_of_spark(cells) == rows_of_spark(archive)
