"""Queries that expose each feature engineering stage of the closing-price model, fitted on the training month.

Training rows are the quote store rows that have a date containing ``2023-06``, a non-null ticker and four
finite prices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from quotemill import defaults
from quotemill.ml.encoding import Vocabulary, compute_vector_stats
from quotemill.ml.features import FeatureSpace
from quotemill.ml.inputs import CATEGORY_FEATURES, PRICE_FEATURES, training_rows
from quotemill.plans import sql_parts as sql
from quotemill.sources.tables import Tables

_INDEXED = f"""
    SELECT _id, ticker, date, dense_rank() OVER (ORDER BY ticker) - 1 AS ticker_index,
           dense_rank() OVER (ORDER BY date) - 1 AS date_index
    FROM ({sql.training_month_sql()})
"""
_INDEXED_BY_COLUMN = f"""
    SELECT _id, unnest(['ticker', 'date']) AS input_column, unnest([ticker, date]) AS category,
           unnest([ticker_index, date_index])::INT AS category_index
    FROM ({_INDEXED})
"""


def string_index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker and date vocabularies for the training month, each indexed from 0 in code point order."""
    categories_df = Vocabulary.fit(_load_training_rows(spark, data_dir)).categories
    return categories_df.select("input_column", "category", _cast_int("category_index"))


STRING_INDEX_VOCABULARY_SQL = (
    f"SELECT DISTINCT * EXCLUDE (_id) FROM ({_INDEXED_BY_COLUMN})"
)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each training row's ticker and date to their vocabulary indices."""
    training_df = _load_training_rows(spark, data_dir).select("_id", *CATEGORY_FEATURES)
    index_cols = [col(f"{column}_index").cast("double") for column in CATEGORY_FEATURES]
    return (
        Vocabulary.fit(training_df)
        .index(training_df)
        .select(*training_df.columns, *index_cols)
    )


STRING_INDEX_SQL = f"""
    SELECT _id, ticker, date, ticker_index::DOUBLE AS ticker_index, date_index::DOUBLE AS date_index
    FROM ({_INDEXED})
"""


def vector_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature vector sizes. One-hot encoding drops the last category of each column."""
    return compute_vector_stats(_load_training_rows(spark, data_dir))


VECTOR_SIZES_SQL = f"""
    SELECT count(*) AS training_rows, count(DISTINCT ticker)::INT AS ticker_count,
           count(DISTINCT date)::INT AS date_count, greatest(ticker_count - 1, 0) AS ticker_width,
           greatest(date_count - 1, 0) AS date_width, ticker_width + date_width + 3 AS feature_width
    FROM ({sql.training_month_sql()})
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each training row's ticker and date, returning each vector's size and active index.

    The last category is encoded as an all-zero vector, so its active index is null.
    """
    training_df = _load_training_rows(spark, data_dir).select("_id", *CATEGORY_FEATURES)
    vocabulary = Vocabulary.fit(training_df)
    vector_cols = [
        struct(
            lit(column).alias("input_column"),
            lit(vocabulary.width(column)).alias("vector_size"),
            vocabulary.hot_index(column).cast("int").alias("hot_index"),
        )
        for column in CATEGORY_FEATURES
    ]
    return vocabulary.index(training_df).select("_id", inline(array(*vector_cols)))


ONE_HOT_ENCODE_SQL = f"""
    SELECT _id, input_column, max(category_index) OVER (PARTITION BY input_column) AS vector_size,
           nullif(category_index, vector_size) AS hot_index
    FROM ({_INDEXED_BY_COLUMN})
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each training row's feature vector, laid out as ticker, date, open, high, low."""
    training_df = _load_training_rows(spark, data_dir).select(
        "_id", *CATEGORY_FEATURES, *PRICE_FEATURES
    )
    vocabulary = Vocabulary.fit(training_df)
    entries_df = vocabulary.index(training_df).select(
        "_id", inline(vocabulary.assemble())
    )
    size_col = lit(vocabulary.vector_size).alias("vector_size")
    return entries_df.select(
        "_id", _cast_int("dimension"), col("value").alias("feature_value"), size_col
    )


ASSEMBLE_FEATURES_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT _id, dimension, x AS feature_value, (SELECT count(*) FROM dimensions)::INT AS vector_size
    FROM entries JOIN dimensions USING (feature) WHERE x <> 0
"""


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted scaler's mean and sample standard deviation per dimension, including zero entries."""
    dimensions_df = FeatureSpace.fit(_load_training_rows(spark, data_dir)).dimensions()
    return dimensions_df.select(
        _cast_int("dimension"), "feature", col("mean").alias("mean_value"), "std_dev"
    )


SCALER_STATISTICS_SQL = f"""
    WITH {sql.model_ctes_sql()} SELECT dimension, feature, mx AS mean_value, std_dev FROM dimensions
"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features to unit standard deviation and return the non-zero entries of each training row's vector.

    Features are not mean-centred, and constant features are scaled to zero.
    """
    training_df = _load_training_rows(spark, data_dir)
    entries_df = (
        FeatureSpace.fit(training_df)
        .scale(training_df)
        .select("_id", inline("features"))
    )
    return entries_df.select(
        "_id", _cast_int("dimension"), col("value").alias("scaled_value")
    )


SCALE_FEATURES_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT _id, dimension, x / nullif(std_dev, 0) AS scaled_value
    FROM entries JOIN dimensions USING (feature) WHERE scaled_value <> 0
"""


def feature_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature selection scores: each feature's correlation with the close and its F-statistic.

    Both are null for a constant feature, and the F-statistic is infinite for a perfect fit.
    """
    dimensions_df = FeatureSpace.fit(_load_training_rows(spark, data_dir)).dimensions()
    return dimensions_df.select(
        _cast_int("dimension"), "feature", "correlation", "f_score"
    )


FEATURE_F_SCORES_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT dimension, feature, r AS correlation,
           CASE WHEN n < 3 THEN NULL WHEN 1 - r * r <= 1e-12 THEN 'infinity'::DOUBLE
                ELSE r * r / (1 - r * r) * (n - 2) END AS f_score
    FROM dimensions
"""


def select_top_features(
    spark: SparkSession, data_dir: str, feature_count: int = defaults.FEATURE_COUNT
) -> DataFrame:
    """Select the top ``feature_count`` features from each training row's scaled vector, including zero values."""
    training_df = _load_training_rows(spark, data_dir)
    selected_df = (
        FeatureSpace.fit(training_df)
        .select(training_df, feature_count)
        .select("_id", inline("selected"))
    )
    return selected_df.select(
        "_id", _cast_int("dimension"), "feature", col("value").alias("scaled_value")
    )


SELECT_TOP_FEATURES_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT _id, dimension, feature, coalesce({sql.SELECTED_VALUE} / nullif(std_dev, 0), 0) AS scaled_value
    FROM training JOIN model USING (fit)
"""


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(Tables(spark, data_dir).quote_store)


def _cast_int(name: str) -> Column:
    return col(name).cast("int")
