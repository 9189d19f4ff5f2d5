"""Match propensity: the probability that the provider matches a line's subscriber."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from samplekit.functions.attributes import STRATUM_COLUMNS
from samplekit.functions.sql import literal, named_columns, total
from samplekit.operators.rows import collect_aggregates
from samplekit.plans.features import IS_HELD_OUT
from samplekit.plans.frame import frame, join_by_person
from samplekit.plans.matching import submissions
from samplekit.runs import job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

# L2 prior that shrinks the coefficients of rare values towards zero; worth about twenty examples.
_PRIOR_STRENGTH = 5.0

# Each value becomes a term "column=value"; a null becomes the bare column name.
_TERMS_EXPR = "array({}) AS terms".format(
    ", ".join(
        f"concat_ws('=', {literal(column)}, {column})" for column in STRATUM_COLUMNS
    )
)


@job
def match_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of every line in the sampling frame from earlier waves.

    The model is a logistic regression on the six stratum columns; unseen values have no effect.
    ``held_out_match`` is the actual outcome for submitted people who were held out of training.
    """
    warehouse = Warehouse(spark, data_dir)
    submissions_df = submissions(warehouse, *STRATUM_COLUMNS)
    train_df = materialise(
        submissions_df.filter(f"NOT {IS_HELD_OUT}")
        .groupBy(*STRATUM_COLUMNS, "matched")
        .agg(*named_columns(people="count(*)"))
        .selectExpr(_TERMS_EXPR, "double(matched) AS label", "people")
    )
    held_out_df = (
        submissions_df.filter(IS_HELD_OUT)
        .selectExpr("nik", "matched AS held_out_match")
        .distinct()
    )
    lines = frame(warehouse).selectExpr(
        "msisdn", "nik", "stratum_key", *STRATUM_COLUMNS
    )
    lines = join_by_person(lines, held_out_df)

    counts = collect_aggregates(
        train_df, n_examples=total("people"), n_terms=total("size(terms)")
    )
    if n_examples := counts["n_examples"]:
        stages = [
            CountVectorizer(
                inputCol="terms", outputCol="features", vocabSize=counts["n_terms"]
            ),
            LogisticRegression(
                family="binomial",
                weightCol="people",
                regParam=_PRIOR_STRENGTH / n_examples,
                standardization=False,
                maxIter=40,
                tol=1e-5,
            ),
        ]
        scored_df = (
            Pipeline(stages=stages)
            .fit(train_df)
            .transform(lines.selectExpr("*", _TERMS_EXPR))
        )
        scored_df = scored_df.withColumn(
            "match_probability", vector_to_array("probability")[1]
        )
    else:
        scored_df = lines.selectExpr("*", "double(NULL) AS match_probability")
    return scored_df.select(
        "msisdn", "stratum_key", "match_probability", "held_out_match"
    )
