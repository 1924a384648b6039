"""User-defined catalogs: the uploaded code-to-catalog mapping and product links.

Catalogs are shared by all companies.  Names equal ignoring case and accents
are one catalog, shown in its smallest spelling in code-point order; blanks
count.  A product is linked when its code equals a mapped code ignoring case
and accents; when a code maps to several catalogs the greatest lower-cased name
wins.  Matching uses Spark's ``UNICODE_CI_AI`` collation, so the joins stay
ordinary hash-partitioned equi-joins on a collation key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpareto.functions.expressions import ci_ai

# Accepted spellings of the two mapping columns in an uploaded file.
CATALOG_HEADERS = ("catalog", "catalogo", "Catalogo", "Catálogo", "catálogo")
CODE_HEADERS = ("code", "codigo", "Codigo", "Código", "código")


class CatalogFileError(ValueError):
    """An uploaded mapping file that is missing, unreadable or lacks the two columns."""


def catalog_columns(df: DataFrame) -> DataFrame:
    """Select the catalog and code columns under any accepted header, as strings."""
    cat = next((c for c in CATALOG_HEADERS if c in df.columns), None)
    code = next((c for c in CODE_HEADERS if c in df.columns), None)
    if cat is None or code is None:
        raise CatalogFileError(f"no catalog/code columns among {df.columns}")
    return df.select(F.col(cat).cast("string").alias("catalog"),
                     F.col(code).cast("string").alias("code"))


def clean_mapping(df: DataFrame) -> DataFrame:
    """Distinct (catalog, code) pairs with both values present, text unchanged."""
    return df.select("catalog", "code").dropna().dropDuplicates()


def canonical_catalogs(mapping: DataFrame) -> DataFrame:
    """(name_key, catalog): each catalog class and its canonical spelling."""
    return (mapping.groupBy(ci_ai(F.col("catalog")).alias("name_key"))
                   .agg(F.min("catalog").alias("canonical")))


def catalog_names(mapping: DataFrame) -> DataFrame:
    """One row per catalog of the cleaned mapping, in canonical spelling."""
    return canonical_catalogs(clean_mapping(mapping)).select(F.col("canonical").alias("name"))


def with_canonical(mapping: DataFrame) -> DataFrame:
    """Cleaned pairs with the canonical catalog name added."""
    m = clean_mapping(mapping)
    canon = canonical_catalogs(m)
    return m.join(canon, ci_ai(m["catalog"]) == canon["name_key"], "inner").drop("name_key")


def catalog_code_lists(mapping: DataFrame) -> DataFrame:
    """Per catalog: its distinct codes as written, sorted in code-point order."""
    pairs = with_canonical(mapping).select(F.col("canonical").alias("catalog"), "code").distinct()
    return (pairs.groupBy("catalog")
                 .agg(F.array_sort(F.collect_list("code")).alias("codes"))
                 .withColumn("n_codes", F.size("codes").cast("bigint")))


def code_catalogs(mapping: DataFrame) -> DataFrame:
    """(code_key, catalog): the winning canonical catalog of each code class."""
    pairs = with_canonical(mapping)
    return (pairs.groupBy(ci_ai(F.col("code")).alias("code_key"))
                 .agg(F.max_by("canonical", F.lower(F.col("canonical"))).alias("catalog")))


def product_catalogs(products: DataFrame, mapping: DataFrame) -> DataFrame:
    """(enterprise, id_admin, code, catalog) for every product; catalog NULL without a match."""
    winners = code_catalogs(mapping)
    p = products.select("enterprise", "id_admin", "code")
    return (p.join(winners, ci_ai(p["code"]) == winners["code_key"], "left")
             .select("enterprise", "id_admin", "code", "catalog"))


def product_groups(products: DataFrame, links: DataFrame) -> DataFrame:
    """Products with a catalog: (enterprise, product_id, catalog, family_id, subfamily_id, create_date)."""
    return (products.join(links.select("enterprise", "id_admin", "catalog"), ["enterprise", "id_admin"], "inner")
                    .where(F.col("catalog").isNotNull())
                    .select("enterprise", F.col("id_admin").alias("product_id"), "catalog",
                            "family_id", "subfamily_id", "create_date"))


def insert_catalog_names(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """The catalog name table after adding the mapping's names that are not yet present.

    Presence ignores case and accents; new names come in their canonical spelling.
    """
    new = catalog_names(mapping)
    absent = new.join(catalog.select(ci_ai(F.col("name")).alias("_k")),
                      ci_ai(new["name"]) == F.col("_k"), "left_anti")
    return catalog.select("name").unionByName(absent.select("name"))
