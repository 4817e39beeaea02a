"""Label lookups for multilingual codes.

A code's label is its translation in the requested language, falling back to the parent language
and then to the code's description. Only the immediate parent is checked. A null translation
triggers the fallback; an empty string does not.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)

from tierhouse.functions.lookup_joins import LOOKUP_VIEW
from tierhouse.operators.joins import prepare_lookup
from tierhouse.operators.sql_functions import SqlFunction

# Language IDs in the source system: 4 is English and 10 is Spanish.
LABEL_LANGUAGE = 4
FILTER_LANGUAGE = 10

ENUM_LABEL = SqlFunction(
    name="enum_label",
    parameters="code BIGINT, language BIGINT",
    returns="STRING",
    body=f"""coalesce(
        try_element_at(
            (SELECT first(lookup_texts) FROM {LOOKUP_VIEW} WHERE lookup_code = code), language),
        (SELECT first(lookup_description) FROM {LOOKUP_VIEW} WHERE lookup_code = code))""",
)


def filter_by_language(df: DataFrame, language: int = FILTER_LANGUAGE) -> DataFrame:
    """Filter a multilingual table to one language, with no fallback."""
    return df.filter(col("language_id") == language)


def decode(
    df: DataFrame, labels: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add a label column for each code column, from a lookup of ``enum_id`` and ``label``.

    Rows with a null or unknown code are kept and get a null label. The lookup is materialized
    once and reused for every column.
    """
    lookup = prepare_lookup(labels.select("enum_id", "label"))
    for code_col, label_col in column_mapping.items():
        renamed = lookup.toDF("_code", label_col)
        df = df.join(renamed, col(code_col) == col("_code"), "left").drop("_code")
    return df


@dataclass(frozen=True)
class CodeTables:
    """Reference tables for codes, their translations and the language hierarchy."""

    codes: DataFrame
    strings: DataFrame
    languages: DataFrame

    def direct_translations(self, language: int = LABEL_LANGUAGE) -> DataFrame:
        """Left join codes to their translations in ``language``, with a ``matched`` flag."""
        texts = filter_by_language(self.strings, language)
        return self.codes.join(texts, "text_id", "left").select(
            "enum_id",
            "description",
            "translated_text",
            col("language_id").isNotNull().alias("matched"),
        )

    def parent_translations(self, language: int = LABEL_LANGUAGE) -> DataFrame:
        """Left join codes to their translations in the parent of ``language``."""
        texts = self._texts(self._parent_of(language), "translated_text")
        return self.codes.join(texts, "text_id", "left").select(
            "enum_id",
            self._parent_of(language).alias("parent_language_id"),
            "translated_text",
        )

    def translations(self, language: int = LABEL_LANGUAGE) -> DataFrame:
        """Build the lookup exactly as migrated SQL does: duplicate translations add extra rows.

        Use ``labels`` where a join must not fan out, and ``coverage`` to find the affected codes.
        """
        return (
            self.codes.join(
                self._texts(lit(language), "direct_text"), "text_id", "left"
            )
            .join(
                self._texts(self._parent_of(language), "parent_text"), "text_id", "left"
            )
            .select(
                "enum_id",
                coalesce("direct_text", "parent_text", "description").alias("label"),
            )
        )

    def labels(self, language: int = LABEL_LANGUAGE) -> DataFrame:
        """Return one row per code with its ``label``, taking the minimum of any duplicates."""
        is_direct = col("language_id") == language
        direct_text = F.min(when(is_direct, col("translated_text")))
        text = coalesce(direct_text, F.min("translated_text"))
        texts = (
            self.strings.filter(
                is_direct | (col("language_id") == self._parent_of(language))
            )
            .groupBy("text_id")
            .agg(text.alias("text"))
        )
        return self.codes.join(texts, "text_id", "left").select(
            *self.codes.columns, coalesce("text", "description").alias("label")
        )

    def deploy_label_function(self) -> None:
        """Let SQL call ``enum_label(code, language)``, with a language that may vary by row.

        Catalyst turns each call into joins, so nothing is looked up row by row. The lookup behind
        it has one row per code, and translated SQL joins that directly.
        """
        text = coalesce("direct_text", "parent_text")
        by_language = map_from_entries(collect_list(struct("language_id", text)))
        texts = (
            self._texts_by_language()
            .groupBy("text_id")
            .agg(by_language.alias("lookup_texts"))
        )
        lookup = self.codes.join(texts, "text_id", "left").selectExpr(
            "enum_id AS lookup_code",
            "lookup_texts",
            "description AS lookup_description",
        )
        prepare_lookup(lookup).createOrReplaceTempView(LOOKUP_VIEW)
        ENUM_LABEL.deploy(self.codes.sparkSession)

    def coverage(self) -> DataFrame:
        """Count codes by the source of their label, per listed language and code group.

        ``repeated_count`` is the number of codes with more than one row in ``translations``.
        """
        is_direct = col("direct_text").isNotNull()
        is_inherited = ~is_direct & col("parent_text").isNotNull()
        is_translated = is_direct | is_inherited
        has_description = col("description").isNotNull()
        # Count every code as untranslated in every language, then adjust for its translations.
        baseline = (
            self.codes.groupBy("enum_group")
            .agg(
                count("*").alias("code_count"),
                count_if(has_description).alias("description_count"),
                count_if(~has_description).alias("unlabelled_count"),
            )
            .withColumn(
                "language_ids", self.languages.agg(collect_list("language_id")).scalar()
            )
            .withColumn("language_id", explode("language_ids"))
        )
        texts = self._texts_by_language().join(self.languages, "language_id", "semi")
        adjustments = (
            self.codes.join(texts, "text_id")
            .groupBy("language_id", "enum_group")
            .agg(
                count_if(is_direct).alias("direct_count"),
                count_if(is_inherited).alias("parent_count"),
                (-count_if(is_translated & has_description)).alias("description_count"),
                (-count_if(is_translated & ~has_description)).alias("unlabelled_count"),
                count_if("is_repeated").alias("repeated_count"),
            )
        )
        metrics = ("code", "direct", "parent", "description", "unlabelled", "repeated")
        return (
            baseline.unionByName(adjustments, allowMissingColumns=True)
            .groupBy("language_id", "enum_group")
            .agg(*(F.sum(f"{name}_count").alias(f"{name}_count") for name in metrics))
            .fillna(0)
        )

    def _parent_of(self, language: int) -> Column:
        return (
            filter_by_language(self.languages, language)
            .agg(F.max("parent_language_id"))
            .scalar()
        )

    def _texts(self, language: Column, output_col: str) -> DataFrame:
        strings = self.strings.filter(col("language_id") == language)
        return strings.select("text_id", col("translated_text").alias(output_col))

    def _texts_by_language(self) -> DataFrame:
        """Return the minimum direct and inherited translation per text ID and language."""
        children = self.languages.select(
            col("language_id").alias("child_id"),
            col("parent_language_id").alias("language_id"),
        )
        direct = self.strings.select(
            "text_id", "language_id", "translated_text", lit(True)
        )
        inherited = self.strings.join(children, "language_id").select(
            "text_id", "child_id", "translated_text", lit(False)
        )
        text, is_direct = col("text"), col("is_own")
        return (
            direct.union(inherited)
            .toDF("text_id", "language_id", "text", "is_own")
            .groupBy("text_id", "language_id")
            .agg(
                F.min(when(is_direct, text)).alias("direct_text"),
                F.min(when(~is_direct, text)).alias("parent_text"),
                (greatest(count_if(is_direct), count_if(~is_direct)) > 1).alias(
                    "is_repeated"
                ),
            )
        )
