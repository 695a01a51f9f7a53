"""Removal of boilerplate lines that appear on many sites, such as licence notices and share buttons.

A HyperLogLog sketch estimates each line's distinct site count. Sketches are partially aggregated before the shuffle,
so even a line on every page shuffles one row per task. Only lines estimated near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from meterworks.llm.batches import (
    document_key,
    join_document_results,
    unique_column_name,
)
from meterworks.llm.copied_articles import find_lines_outside_duplicate_articles
from meterworks.runtime import materialise_to_parquet

MIN_SITES = 5
SKETCH_BITS = 12

_STANDARD_ERRORS = 6
_WHITE_SPACE = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from ``text``.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are kept, as are lines on
    fewer sites, however often they repeat. By default, an article duplicated across many sites is removed from all
    of them. With ``spare_copies``, exact and near duplicates keep the article's lines, at the cost of near-duplicate
    detection. There is no limit on how much of a document can be removed.

    Overwrites ``text`` and adds or replaces ``n_lines`` (before removal) and ``n_removed``. No rows are added or
    dropped, even if ``doc_id`` is null or duplicated. Null and empty texts are unchanged and have zero lines.
    Documents with a null site do not count towards ``min_sites`` but are still cleaned.
    """
    lines = materialise_to_parquet(hash_lines(docs, site_col))
    frequent_lines = find_frequent_lines(lines, min_sites)
    if spare_copies:
        lines_to_remove = find_lines_outside_duplicate_articles(
            docs, lines, frequent_lines, min_sites
        )
    else:
        lines_to_remove = lines.join(frequent_lines, "line_hash", "left_semi")
    removals = lines_to_remove.groupBy("document").agg(
        collect_set("position").alias("positions")
    )

    removals_col, lines_col, cleaned_col = (
        unique_column_name(docs, name) for name in ("found", "lines", "cleaned")
    )
    positions = col(removals_col)["positions"]
    n_lines = size(lines_col)
    retained = transform(
        array_except(sequence(lit(0), n_lines - 1), positions),
        lambda i: get(lines_col, i),
    )
    annotated = join_document_results(docs, removals, removals_col).withColumn(
        lines_col, _lines()
    )
    annotated = annotated.withColumn(cleaned_col, array_join(retained, "\n"))
    has_boilerplate = col(cleaned_col).isNotNull()
    output_columns = {
        "text": when(has_boilerplate, col(cleaned_col)).otherwise(col("text")),
        "n_lines": when(col("text") != "", n_lines).otherwise(0).cast("long"),
        "n_removed": when(has_boilerplate, size(positions)).otherwise(0).cast("long"),
    }
    return annotated.withColumns(output_columns).drop(
        removals_col, lines_col, cleaned_col
    )


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row (document, site, position, line_hash) per non-blank line."""
    lines = docs.select(
        document_key().alias("document"),
        col(site_col).cast("string").alias("site"),
        posexplode(_lines()).alias("position", "line"),
    )
    trimmed_line = btrim("line", lit(_WHITE_SPACE))
    return (
        lines.filter(trimmed_line != "")
        .withColumn("line_hash", unhex(md5(trimmed_line)))
        .drop("line")
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return (line_hash, n_sites, is_exact) for lines that occur on at least ``min_sites`` sites.

    Estimates within six standard errors of the threshold are replaced with exact counts.
    """
    lines_with_site = lines.filter(col("site").isNotNull())
    margin = _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    # Hash the site first because sketches ignore empty strings.
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    approx_counts = lines_with_site.groupBy("line_hash").agg(estimate.alias("n_sites"))
    approx_counts = materialise_to_parquet(
        approx_counts.filter(col("n_sites") >= math.floor(min_sites - margin))
    )

    is_above_margin = col("n_sites") > math.ceil(min_sites + margin)
    exact_counts = (
        lines_with_site.select("line_hash", "site")
        .distinct()
        .join(approx_counts.filter(~is_above_margin), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count("*").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    accepted_estimates = approx_counts.filter(is_above_margin).withColumn(
        "is_exact", lit(False)
    )
    return accepted_estimates.union(exact_counts.withColumn("is_exact", lit(True)))


def _lines() -> Column:
    return split("text", "\n")
