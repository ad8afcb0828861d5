"""Feature statistics and preprocessing queries.

Unless noted otherwise, connections with a NaN or infinite feature are excluded.
"""

from itertools import accumulate

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classmill.functions.arrays import dot_product
from classmill.models.components import principal_components
from classmill.models.training_set import with_vector
from classmill.models.transforms import (
    FOREST_MAX_CATEGORIES,
    TREE_MAX_CATEGORIES,
    fit_category_indexer,
    fit_scaler,
    with_label_index,
)
from classmill.models.trees import MAX_BINS
from classmill.operators import feature_stats
from classmill.plans.scoring import apply_saved_transforms, fit_and_save_transforms
from classmill.queries.inputs import (
    N_CONNECTION_FEATURES,
    connection_examples,
    connection_line_examples,
    severity_examples,
)
from classmill.runtime.frames import create_local_dataframe
from classmill.runtime.scratch import scratch_path
from classmill.sources.tables import read_table
from classmill.sources.training_files import SEVERITY_LAYOUT, filter_valid_lines

CATEGORY_LIMITS = (TREE_MAX_CATEGORIES, FOREST_MAX_CATEGORIES)
LEADING_COMPONENTS = 10


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connection feature's mean, standard deviation and range for normal traffic and attacks.

    Returns one row per slot and label. NaN and infinite values are counted in ``n_bad``; the other values in the
    same row are still included.
    """
    examples = connection_examples(spark, data_dir, finite_only=False)
    return feature_stats.summarize_slots(examples, ["label"])


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the connection features by how well each detects attacks, using univariate ROC AUC.

    An ``auc`` far from 0.5 in either direction indicates a strong predictor. Returns no rows unless both labels occur.
    """
    return feature_stats.rank_slots_by_auc(connection_examples(spark, data_dir))


def connection_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training connections and the connection files.

    ``max_gap`` is the Kolmogorov-Smirnov statistic: 0 for identical distributions and 1 for disjoint ranges.
    ``n_below`` and ``n_above`` count the lines with values outside the training range.
    """
    return feature_stats.compare_slots(
        connection_examples(spark, data_dir), connection_line_examples(spark, data_dir)
    )


def approx_slot_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinality in one pass and flag the connection features the tree and forest treat as categorical.

    Low distinct counts, which determine the flags, are exact; high counts are accurate to within a few percent.
    """
    examples = connection_examples(spark, data_dir)
    estimates = feature_stats.estimate_slot_cardinality(examples, N_CONNECTION_FEATURES)
    return estimates.withColumns(
        {
            f"categorical_at_{limit}": F.col("approx_distinct") <= limit
            for limit in CATEGORY_LIMITS
        }
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 31 approximate quantiles that divide each connection feature into 32 equal-frequency bins.

    Each boundary is an observed value with a rank error of at most 0.1% of the row count. Repeated boundaries
    indicate a dominant value.
    """
    examples = connection_examples(spark, data_dir)
    return feature_stats.equal_frequency_cuts(examples, N_CONNECTION_FEATURES, MAX_BINS)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the label of each valid severity line to the class index used for tree training.

    The most frequent label gets index 0, and ties go to the lower label.
    """
    lines = filter_valid_lines(
        read_table(spark, data_dir, "severity_lines"), SEVERITY_LAYOUT
    )
    labels_df = lines.selectExpr("line_id", "string(double(label)) AS label_name")
    return with_label_index(labels_df, "label_name")


def categorical_slot_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category index mappings of the low-cardinality connection features for both ``CATEGORY_LIMITS``.

    There is one row per limit, slot and value, with its count. Zero is indexed first, then the other values in
    ascending order.
    """
    examples = connection_examples(spark, data_dir)
    cardinalities = feature_stats.estimate_slot_cardinality(
        examples, N_CONNECTION_FEATURES
    ).collect()
    categorical_slots = [
        slot for slot, n_distinct in cardinalities if n_distinct <= max(CATEGORY_LIMITS)
    ]
    slot_window = Window.partitionBy("slot")
    zero_first_window = slot_window.orderBy(
        F.col("feature_value") != 0, "feature_value"
    )
    return (
        feature_stats.slot_values(examples, slots=categorical_slots)
        .groupBy("slot", F.col("value").alias("feature_value"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("category_index", F.row_number().over(zero_first_window) - 1)
        .withColumn("n_categories", F.count("*").over(slot_window))
        .withColumn("max_categories", F.explode(F.lit(list(CATEGORY_LIMITS))))
        .where("n_categories <= max_categories")
        .select("max_categories", "slot", "category_index", "feature_value", "n_rows")
    )


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each connection's categorical features for the decision tree.

    Slots with at most 15 distinct values use the indices from ``categorical_slot_maps``; the others are unchanged.
    """
    features_df = with_vector(connection_examples(spark, data_dir))
    if features_df.isEmpty():
        return features_df.select("connection_id", "features")
    indexed_df = fit_category_indexer(features_df, TREE_MAX_CATEGORIES).transform(
        features_df
    )
    return indexed_df.select(
        "connection_id", vector_to_array("indexed").alias("features")
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each connection feature to unit sample standard deviation.

    Features are not mean-centered, so zeros and signs are preserved. A constant feature becomes 0.
    """
    features_df = with_vector(connection_examples(spark, data_dir))
    if features_df.isEmpty():
        return features_df.selectExpr("connection_id", "features AS scaled")
    return (
        fit_scaler(features_df)
        .transform(features_df)
        .select("connection_id", vector_to_array("scaled").alias("scaled"))
    )


def apply_fitted_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the category indexer and scaler on the connections table, then apply them to the connection files.

    The files are not used for fitting. An unseen category gets the next unused index, and ``n_unseen`` counts the
    slots with unseen categories in each line.
    """
    path = scratch_path(spark, "transforms")
    fit_and_save_transforms(connection_examples(spark, data_dir), path)
    transformed = apply_saved_transforms(
        connection_line_examples(spark, data_dir), path
    )
    return transformed.select("line_id", "indexed", "scaled", "n_unseen")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each severity feature's loading on the first principal component, the forest's only input.

    Features are not scaled, so the one with the largest variance dominates. Returns no rows if all are constant.
    """
    components = principal_components(severity_examples(spark, data_dir), 1)
    loadings = [
        (slot, loading, component.explained_share)
        for component in components
        for slot, loading in enumerate(component.loadings)
    ]
    return create_local_dataframe(
        spark, loadings, "slot int, loading double, explained_share double"
    )


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid severity line onto the component from ``pca_loadings``, without centering.

    The score is null if all features are constant.
    """
    examples = severity_examples(spark, data_dir)
    components = principal_components(examples, 1)
    score = (
        dot_product("features", components[0].loadings)
        if components
        else F.lit(None).cast("double")
    )
    return examples.select("line_id", "label", score.alias("component_score"))


def scaled_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance explained by the principal components of the scaled severity features.

    Returns one row for each of the top ten components, with its individual and cumulative explained variance ratio.
    """
    components = principal_components(
        severity_examples(spark, data_dir), LEADING_COMPONENTS, scale_first=True
    )
    cumulative_shares = accumulate(
        component.explained_share for component in components
    )
    variances = [
        (
            component_no,
            component.eigenvalue,
            component.explained_share,
            min(cumulative_share, 1.0),
        )
        for component_no, (component, cumulative_share) in enumerate(
            zip(components, cumulative_shares), start=1
        )
    ]
    schema = "component_no int, eigenvalue double, explained_share double, cumulative_share double"
    return create_local_dataframe(spark, variances, schema)
