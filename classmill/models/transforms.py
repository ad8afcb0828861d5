"""Feature transformers fitted on a ``vector`` column: category indexing, scaling and PCA projection."""

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    VectorIndexer,
    VectorIndexerModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.arrays import dot_product
from classmill.models.components import principal_components
from classmill.models.training_set import VECTOR, require_rows

# The tree and the forest treat features with at most this many distinct values as categorical.
TREE_MAX_CATEGORIES = 15
FOREST_MAX_CATEGORIES = 20

FEATURE_SETS = ("pca", "scaled", "indexed")


class Projection(
    Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Transformer that outputs the dot product of ``vector`` and the loadings as a one-element vector."""

    loadings = Param(
        Params._dummy(), "loadings", "weight of each slot", TypeConverters.toListFloat
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        score = array_to_vector(
            F.array(dot_product("_slots", self.getOrDefault(self.loadings)))
        )
        return (
            df.withColumn("_slots", vector_to_array(VECTOR))
            .withColumn(self.getOutputCol(), score)
            .drop("_slots")
        )


def with_label_index(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``label_index``, indexing labels by descending frequency with ties in ascending order."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label_index").fit(df)
    return indexer.transform(df).withColumn(
        "label_index", F.col("label_index").cast("int")
    )


def fit_category_indexer(df: DataFrame, max_categories: int) -> VectorIndexerModel:
    """Fit an indexer that outputs ``indexed``, with low-cardinality features encoded as category indices.

    Zero maps to index 0 if present, other values follow in ascending order, and unseen values share one extra
    index at the end. Each task tracks at most ``max_categories + 1`` values per feature.
    """
    indexer = VectorIndexer(
        maxCategories=max_categories,
        inputCol=VECTOR,
        outputCol="indexed",
        handleInvalid="keep",
    )
    return indexer.fit(require_rows(df))


def fit_scaler(df: DataFrame) -> StandardScalerModel:
    """Fit a scaler that outputs ``scaled``: unit sample standard deviation, uncentred; constant features become 0."""
    return StandardScaler(
        withMean=False, withStd=True, inputCol=VECTOR, outputCol="scaled"
    ).fit(require_rows(df))


def fit_projection(df: DataFrame) -> Projection:
    """Fit a projection that outputs ``pca``: the uncentred first principal component score, or 0 for constant data."""
    components = principal_components(
        require_rows(df).select(vector_to_array(VECTOR).alias("features")), 1
    )
    projection = Projection()
    projection.set(projection.outputCol, "pca")
    projection.set(projection.loadings, components[0].loadings if components else ())
    return projection


def fit_feature_set(
    df: DataFrame, feature_set: str, max_categories: int
) -> Transformer:
    """Fit only the transformer needed for ``feature_set``, which must be one of ``FEATURE_SETS``."""
    if feature_set == "pca":
        return fit_projection(df)
    if feature_set == "scaled":
        return fit_scaler(df)
    if feature_set == "indexed":
        return fit_category_indexer(df, max_categories)
    raise ValueError(f"feature_set must be one of {FEATURE_SETS}, not {feature_set!r}")


def count_unseen_categories(indexer: VectorIndexerModel, indexed_col: str) -> Column:
    """Count the features in an indexed array whose category was not seen during fitting."""
    terms = [
        f"int({indexed_col}[{slot}] = {len(mapping)})"
        for slot, mapping in sorted(indexer.categoryMaps.items())
    ]
    return F.expr(" + ".join(terms) or "0")
