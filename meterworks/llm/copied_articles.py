"""Distinguishes the lines of a widely duplicated article from boilerplate, since both appear on many sites.

Documents are grouped with their exact and near duplicates. A frequent line (one that appears on many sites) is
part of a group's article in two cases:

1. It is frequent because of the duplicates: the number of other groups containing it is below both the site
   threshold and the number of sites on which this group contains it.
2. The group has bare documents (``is_bare``: consisting only of frequent lines) and the line is part of their body:
   it appears on several of the group's sites, and in more than half as many bare documents as their most common
   line. Non-bare documents keep it only if the group accounts for most of the documents containing it, since they
   may be short pages with a long licence.

A bare document also keeps lines that appear in fewer groups than the site threshold, since it is then a duplicate
with a long footer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    xxhash64,
)

from meterworks.llm.batches import document_key
from meterworks.llm.near_duplicates import near_duplicate_groups
from meterworks.llm.skew import join_totals
from meterworks.runtime import materialise_to_parquet


def find_lines_outside_duplicate_articles(
    docs: DataFrame, lines: DataFrame, frequent_lines: DataFrame, min_sites: int
) -> DataFrame:
    """Return (document, position) for the hashed ``lines`` in ``frequent_lines`` but not in a duplicated article."""
    grouped_lines = _with_duplicate_groups(
        docs, lines, materialise_to_parquet(frequent_lines.select("line_hash"))
    )
    by_line_and_group = (
        grouped_lines.drop("position").distinct().groupBy("line_hash", "group")
    )
    line_group_stats = materialise_to_parquet(
        by_line_and_group.agg(
            count_distinct("site").alias("n_sites"),
            count("*").alias("n_texts"),
            count_if("is_bare").alias("n_bare"),
        )
    )
    line_stats = line_group_stats.groupBy("line_hash").agg(
        count("*").alias("n_groups"), F.sum("n_texts").alias("all_texts")
    )
    group_stats = line_group_stats.groupBy("group").agg(
        F.max("n_bare").alias("most_bare")
    )
    candidates = line_group_stats.filter("n_sites > 1 OR n_bare > 0")
    candidates = join_totals(
        join_totals(candidates, line_stats, "line_hash"), group_stats, "group"
    )

    is_group_specific = col("n_groups") - 1 < least("n_sites", lit(min_sites))
    is_body = (col("n_sites") > 1) & (2 * col("n_bare") > col("most_bare"))
    exemptions = candidates.select(
        "line_hash",
        "group",
        (is_group_specific | (is_body & (2 * col("n_texts") > col("all_texts")))).alias(
            "in_all"
        ),
        (is_body | (col("n_groups") < min_sites)).alias("in_bare"),
    )
    flagged_lines = grouped_lines.join(
        materialise_to_parquet(exemptions.filter("in_all OR in_bare")),
        ["line_hash", "group"],
        "left",
    )
    return flagged_lines.filter("(in_all OR in_bare AND is_bare) IS NOT TRUE").select(
        "document", "position"
    )


def _with_duplicate_groups(
    docs: DataFrame, lines: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Filter ``lines`` to frequent lines, adding their document's duplicate ``group`` and ``is_bare`` flag."""
    flagged_lines = lines.join(
        frequent_lines.withColumn("hit", lit(True)), "line_hash", "left"
    )
    line_counts = flagged_lines.groupBy("document").agg(
        count("hit").alias("n_hits"), count("*").alias("n_lines")
    )
    matched_docs = line_counts.filter("n_hits > 0").selectExpr(
        "document", "n_hits = n_lines AS is_bare"
    )
    texts = docs.select(document_key().alias("document"), "text").join(
        matched_docs, "document"
    )
    # Input ids may be null or non-unique, which would split duplicate groups or merge unrelated documents.
    texts = materialise_to_parquet(texts.withColumn("doc_id", xxhash64("document")))
    groups = (
        near_duplicate_groups(texts)
        .select("doc_id", col("component_id").alias("group"))
        .distinct()
    )
    members = texts.drop("text").distinct().join(groups, "doc_id").drop("doc_id")
    return materialise_to_parquet(
        lines.join(frequent_lines, "line_hash", "left_semi").join(members, "document")
    )
