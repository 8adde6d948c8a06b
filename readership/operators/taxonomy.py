"""Three-level content taxonomy of CMS pages.

Level 3 is the page type, corrected by the id prefix; level 2 groups level-3 types;
level 1 folds both review groups into 'Review'. All matches are exact: case and
trailing blanks are not cleaned, so an unlisted spelling lands in 'Other'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.functions.text import first_letter_run

# id prefix -> corrected level-3 type
PREFIX_TYPES = {"CL": "Collective", "PO": "Blog"}

# level-2 group -> level-3 types it holds
LEVEL2_GROUPS = {
    "Core Review": ["Buying Guide", "Review", "Single", "Subjective", "Temporary Template"],
    "Non-Core Review": ["Collective", "How To", "Listicle", "Staff Pick"],
    "Site Navigation": ["Home", "Search", "Leaderboard", "Section", "404", "All"],
    "Deals Page": ["Special Event"],
}
# level-3 types that are their own level-2 group
LEVEL2_UNCHANGED = ["Blog", "List"]
LEVEL2_DEFAULT = "Other"

# level-1 group -> level-2 groups it holds; other level-2 groups carry over
LEVEL1_GROUPS = {"Review": ["Core Review", "Non-Core Review"]}


def corrected_type(prefix: Column, page_type: Column, overrides: dict[str, str] = PREFIX_TYPES) -> Column:
    out = page_type
    for p, t in reversed(list(overrides.items())):
        out = F.when(prefix == F.lit(p), F.lit(t)).otherwise(out)
    return out


def level2(level3: Column) -> Column:
    out = F.when(level3.isin(*LEVEL2_UNCHANGED), level3)
    for group, members in LEVEL2_GROUPS.items():
        out = out.when(level3.isin(*members), F.lit(group))
    return out.otherwise(F.lit(LEVEL2_DEFAULT))


def level1(level2_col: Column) -> Column:
    out = None
    for group, members in LEVEL1_GROUPS.items():
        cond = level2_col.isin(*members)
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    return out.otherwise(level2_col)


def classify_pages(pages: DataFrame, id_col: str = "ga_id", type_col: str = "page_type") -> DataFrame:
    """Add ``cms_id`` and ``content_type_3/2/1`` to every catalog row (no deduplication)."""
    prefix = first_letter_run(id_col)
    with_prefix = pages.withColumn("cms_id", prefix)
    l3 = corrected_type(F.col("cms_id"), F.col(type_col))
    return (with_prefix.withColumn("content_type_3", l3)
                       .withColumn("content_type_2", level2(F.col("content_type_3")))
                       .withColumn("content_type_1", level1(F.col("content_type_2"))))


def content_taxonomy(pages: DataFrame, id_col: str = "ga_id", type_col: str = "page_type") -> DataFrame:
    """One row per distinct (cms_id, content_type_3) with both upper levels."""
    classified = classify_pages(pages.select(id_col, type_col), id_col, type_col)
    return (classified.select("cms_id", "content_type_3").distinct()
                      .withColumn("content_type_2", level2(F.col("content_type_3")))
                      .withColumn("content_type_1", level1(F.col("content_type_2"))))
