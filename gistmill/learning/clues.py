"""Word form features, and lookup tables that give tasks access to models keyed by those features.

A feature (the ``clue`` column) is a whole form or one of its suffixes. Models are never pruned, regardless of size.
"""

import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.operators.row_lookup import RowLookup

_WHOLE_FORM_MARKER = "="
_DIGIT = "[0-9]"

# Takes the column added by ``FeatureTable.attach`` and word forms. Returns the model rows for those forms' features.
FeatureReader = Callable[[pa.Array, Sequence[str]], dict[str, list[dict]]]


def feature_columns(form: Column, num_suffixes: int) -> list[Column]:
    """Return the whole-form feature, followed by the suffix features of length 0 to ``num_suffixes - 1``.

    Digits in suffixes are normalized to 0.
    """
    normalized = F.regexp_replace(form, _DIGIT, "0")
    suffix_features = (
        F.concat(F.lit(str(n)), F.right(normalized, F.lit(n)))
        for n in range(num_suffixes)
    )
    return [F.concat(F.lit(_WHOLE_FORM_MARKER), form), *suffix_features]


def feature_names(form: str, num_suffixes: int) -> list[str]:
    """Return the same features as ``feature_columns`` for a Python string."""
    normalized = re.sub(_DIGIT, "0", form[-num_suffixes:])
    return [
        _WHOLE_FORM_MARKER + form,
        *(
            f"{n}{normalized[max(len(normalized) - n, 0) :]}"
            for n in range(num_suffixes)
        ),
    ]


def weighted_features(form: Column, suffix_weights: Sequence[float]) -> Column:
    """Return the form's features and weights as ``(clue, trust)`` structs. The whole-form feature has a null weight."""
    pairs = zip(feature_columns(form, len(suffix_weights)), [None, *suffix_weights])
    return F.array(
        *(
            F.struct(feature.alias("clue"), F.lit(weight).cast("double").alias("trust"))
            for feature, weight in pairs
        )
    )


class FeatureTable:
    """Lookup table of model rows, keyed by feature (``clue``).

    The number of whole-form features grows with the training data, so their lookup is sized separately.
    """

    def __init__(self, rows: DataFrame, num_suffixes: int):
        by_feature = rows.groupBy("clue").agg(
            F.sort_array(F.collect_list(F.struct(*rows.drop("clue").columns)))
        )
        by_feature = by_feature.toDF("clue", "rows")
        is_whole_form = F.col("clue").startswith(_WHOLE_FORM_MARKER)
        self._forms = RowLookup(by_feature.filter(is_whole_form), "clue")
        self._endings = RowLookup(by_feature.filter(~is_whole_form), "clue")
        self._ending_count = num_suffixes

    def attach(self, df: DataFrame, forms: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, which a ``reader`` uses to look up the features of any of the row's ``forms``."""

        def select_features(subset: slice) -> Column:
            return F.flatten(
                F.transform(
                    forms,
                    lambda form: F.array(
                        *feature_columns(form, self._ending_count)[subset]
                    ),
                )
            )

        with_forms = self._forms.attach(df, select_features(slice(1)), "_forms")
        with_suffixes = self._endings.attach(
            with_forms, select_features(slice(1, None)), "_endings"
        )
        return with_suffixes.withColumn(
            output_col, F.struct("_forms", "_endings")
        ).drop("_forms", "_endings")

    def reader(self) -> FeatureReader:
        """Return a function that tasks call to look up model rows."""
        finders = (self._forms.finder(), self._endings.finder())
        num_suffixes = self._ending_count

        def read_features(
            attached: pa.Array, forms: Iterable[str]
        ) -> dict[str, list[dict]]:
            keys = pa.array(
                {
                    feature
                    for form in forms
                    for feature in feature_names(form, num_suffixes)
                },
                pa.string(),
            )
            matches = (
                find(entries, keys).drop_null()
                for find, entries in zip(finders, attached.flatten())
            )
            return {
                entry["clue"]: entry["rows"]
                for table in matches
                for entry in table.to_pylist()
            }

        return read_features
