"""Pipeline stages that assemble numeric and categorical columns into a feature vector with named attributes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import RFormula, RFormulaModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from tablewright.functions.literals import index_in_list
from tablewright.functions.names import column, quoted
from tablewright.ml.examples import WEIGHT
from tablewright.operators.categories import Categories, all_categories, category_counts

FEATURES = "features"

# Clip to this magnitude because learners reject infinity. The midpoint of two clipped values is still finite.
_MAX_MAGNITUDE_SQL = "1e300D"


class Feature(NamedTuple):
    """One slot of a feature vector; ``kind`` is ``"numeric"`` or ``"nominal"``."""

    name: str
    kind: str


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds a ``features`` vector: the numeric columns, then the index-encoded categorical columns.

    It never fails on a row or drops one. Unseen categories share the code after the last known category, and missing
    numeric values are filled with zero. The category lists are persisted with the model.
    """

    numeric = Param(
        Params._dummy(),
        "numeric",
        "columns used as they are",
        TypeConverters.toListString,
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "the values of each categorical column, in code order",
    )

    def __init__(
        self, numeric: Sequence[str] = (), categories: Categories | None = None
    ) -> None:
        super().__init__()
        self._set(numeric=list(numeric), categories=dict(categories or {}))

    def numeric_columns(self) -> list[str]:
        return self.getOrDefault(self.numeric)

    def category_lists(self) -> Categories:
        return self.getOrDefault(self.categories)

    def most_codes(self) -> int:
        """Return the maximum cardinality of any categorical column, including the code for unseen values."""
        return max(
            (len(values) + 1 for values in self.category_lists().values()), default=0
        )

    def features(self) -> list[Feature]:
        """Return the features in vector order."""
        numeric = [Feature(name, "numeric") for name in self.numeric_columns()]
        return numeric + [Feature(name, "nominal") for name in self.category_lists()]

    def as_array(self, df: DataFrame) -> Column:
        """The ``features`` of ``rows`` as an ``array<double>`` that carries the same description as the vector."""
        return self._values(df).alias(FEATURES, metadata=self._metadata())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(
            "*",
            array_to_vector(self._values(dataset)).alias(
                FEATURES, metadata=self._metadata()
            ),
        )

    def _values(self, df: DataFrame) -> Column:
        numeric_values = [
            expr(
                f"greatest(least(nanvl(coalesce(double({quoted(name)}), 0D), 0D), {_MAX_MAGNITUDE_SQL}), -{_MAX_MAGNITUDE_SQL})"
            )
            for name in self.numeric_columns()
        ]
        category_codes = [
            index_in_list(df, name, values)
            for name, values in self.category_lists().items()
        ]
        return array(*numeric_values, *category_codes).cast("array<double>")

    def _metadata(self) -> dict:
        attributes: dict[str, list[dict]] = {}
        for idx, (name, kind) in enumerate(self.features()):
            arity = (
                {"num_vals": len(self.category_lists()[name]) + 1}
                if kind == "nominal"
                else {}
            )
            attributes.setdefault(kind, []).append({"idx": idx, "name": name, **arity})
        return {"ml_attr": {"attrs": attributes, "num_attrs": len(self.features())}}


class FeatureIndexer(Estimator):
    """Estimator that fits a :class:`FeatureEncoder` on weighted examples, treating null as a regular category.

    Every distinct value gets its own code, in descending order of frequency, so model size grows with cardinality.
    """

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str]) -> None:
        super().__init__()
        self._numeric = list(numeric)
        self._categorical = list(categorical)

    def _fit(self, dataset: DataFrame) -> FeatureEncoder:
        counts = category_counts(
            dataset, self._categorical, sums=[WEIGHT], count_null=True
        )
        weighted_counts = counts.withColumn("n_rows", col(f"{WEIGHT}_sum"))
        return FeatureEncoder(
            self._numeric, all_categories(weighted_counts, self._categorical)
        )


def describe_features(df: DataFrame, features_col: str = FEATURES) -> list[Feature]:
    """Return the features of every kind recorded in a column's ML metadata, in vector order."""
    attributes = df.schema[features_col].metadata["ml_attr"]["attrs"]
    indexed = [
        (attr["idx"], Feature(attr["name"], kind))
        for kind, attrs in attributes.items()
        for attr in attrs
    ]
    return [feature for _, feature in sorted(indexed)]


def as_label(code: Column, values: Sequence[str], name: str = "label") -> Column:
    """Alias a column of class codes and attach metadata mapping each code to its value."""
    return code.alias(
        name,
        metadata={"ml_attr": {"type": "nominal", "name": name, "vals": list(values)}},
    )


def with_indexed_label(df: DataFrame, input_col: str) -> DataFrame:
    """Add a ``label`` column that index-encodes ``input_col``, with 0 for the most frequent value. Nulls stay null.

    The metadata of ``label`` maps each code to its original value.
    """
    values = all_categories(category_counts(df, [input_col]), [input_col])[input_col]
    return df.select(
        "*",
        as_label(
            when(column(input_col).isNotNull(), index_in_list(df, input_col, values)),
            values,
        ),
    )


def fit_formula(df: DataFrame, formula: str) -> tuple[RFormulaModel, list[str]]:
    """Fit an R-style formula and return the stage that adds ``label`` and ``features``, plus its numeric inputs."""
    stage = RFormula(formula=formula, handleInvalid="keep").fit(df)
    factors = [
        factor
        for term in describe_features(stage.transform(df))
        for factor in term.name.split(":")
    ]
    return stage, [name for name in dict.fromkeys(factors) if name in df.columns]
