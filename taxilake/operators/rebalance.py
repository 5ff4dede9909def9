"""File-level rebalancing plans computed from a listing, without touching data.

``pairwise_plan`` describes the classic single pass in path order: in-band files are copied,
oversized files halved, and undersized files merged two at a time in the order they are met (a
merged pair over the upper bound is halved again; a last unpaired small file is copied as is).
Outputs are numbered in the order the pass would write them.

The plan is made from a listing, so it can be reviewed before any data moves; byte figures of
rewritten files are estimates, since re-encoding changes sizes. ``operators.compaction`` rewrites files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.operators.layout import MAX_FILE_BYTES, MIN_FILE_BYTES, size_action
from taxilake.operators.ordering import global_index

_EVENT = "struct<pos:bigint,sub:int,action:string,inputs:array<string>,bytes:bigint>"


def pairwise_plan(files: DataFrame, min_bytes: int = MIN_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """``(output_no, output_name, action, inputs, bytes)`` for one rebalancing pass over ``files``."""
    ranked = global_index(files.select("path", "bytes"), [F.col("path")], "pos").withColumn(
        "class", size_action(F.col("bytes"), min_bytes, max_bytes)
    )
    half_lo = F.floor(F.col("bytes") / 2).cast("bigint")
    half_hi = (F.col("bytes") - half_lo).cast("bigint")
    singles = ranked.where(F.col("class") != "merge").select(
        F.explode(
            F.when(
                F.col("class") == "keep",
                F.array(F.struct(F.col("pos"), F.lit(0).alias("sub"), F.lit("copy").alias("action"),
                                 F.array("path").alias("inputs"), F.col("bytes"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("pos"), F.lit(0).alias("sub"), F.lit("split").alias("action"),
                             F.array("path").alias("inputs"), half_lo.alias("bytes")),
                    F.struct(F.col("pos"), F.lit(1).alias("sub"), F.lit("split").alias("action"),
                             F.array("path").alias("inputs"), half_hi.alias("bytes")),
                )
            )
        ).alias("e")
    ).select("e.*")

    small = global_index(ranked.where(F.col("class") == "merge"), [F.col("pos")], "j")
    pairs = small.groupBy(F.floor(F.col("j") / 2).alias("pair")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "path", "bytes"))).alias("m")
    )
    total = F.aggregate(F.col("m"), F.lit(0).cast("bigint"), lambda acc, x: acc + x["bytes"])
    paths = F.transform(F.col("m"), lambda x: x["path"])
    last_pos = F.element_at(F.col("m"), -1)["pos"]
    # A lone small file left at the end of the pass is copied after everything else.
    leftover_pos = F.lit(1 << 62).cast("bigint")
    merged = pairs.select(
        F.explode(
            F.when(F.size("m") == 1, F.array(F.struct(leftover_pos.alias("pos"), F.lit(0).alias("sub"),
                                                      F.lit("leftover").alias("action"), paths.alias("inputs"),
                                                      total.alias("bytes"))))
            .when(total <= max_bytes, F.array(F.struct(last_pos.alias("pos"), F.lit(0).alias("sub"),
                                                       F.lit("merge").alias("action"), paths.alias("inputs"),
                                                       total.alias("bytes"))))
            .otherwise(F.array(
                F.struct(last_pos.alias("pos"), F.lit(0).alias("sub"), F.lit("merge_split").alias("action"),
                         paths.alias("inputs"), F.floor(total / 2).cast("bigint").alias("bytes")),
                F.struct(last_pos.alias("pos"), F.lit(1).alias("sub"), F.lit("merge_split").alias("action"),
                         paths.alias("inputs"), (total - F.floor(total / 2)).cast("bigint").alias("bytes")),
            ))
        ).alias("e")
    ).select("e.*")

    events = singles.unionByName(merged)
    numbered = global_index(events, [F.col("pos"), F.col("sub")], "output_no")
    return numbered.select(
        "output_no",
        F.format_string("part_%04d.parquet", F.col("output_no")).alias("output_name"),
        "action",
        "inputs",
        "bytes",
    )
