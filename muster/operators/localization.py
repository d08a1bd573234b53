"""Translation of codes into localized text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.scaling.joins import broadcast_if_small


def get_translations(
    code_names: DataFrame, locale: str, normalize: Callable[[str], Column] = F.col
) -> DataFrame:
    """Return one translation per code key for ``locale``.

    If a key has several translations, the lexicographically smallest is used. ``normalize`` is
    applied to the keys, for codes with inconsistent casing such as GUIDs.
    """
    return (
        code_names.select(
            normalize("code_key").alias("code_key"), F.inline("translations")
        )
        .where(F.col("locale") == locale)
        .groupBy("code_key")
        .agg(F.min("wording").alias("wording"))
    )


def localize(df: DataFrame, translations: DataFrame, **keys: Column) -> DataFrame:
    """Add a localized column per keyword argument, falling back to the key if untranslated."""
    translations = broadcast_if_small(translations)
    for name, key in keys.items():
        df = (
            df.withColumn("code_key", key)
            .join(translations, "code_key", "left")
            .select(*df.columns, F.coalesce("wording", "code_key").alias(name))
        )
    return df
