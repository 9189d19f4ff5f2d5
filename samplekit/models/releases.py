"""Model retraining as labels are added, corrected or withdrawn, and learning curve analysis."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.concurrency import parallel_map
from samplekit.errors import ConflictError
from samplekit.functions.dates import is_before_day
from samplekit.functions.lottery import sha256_sampling_order
from samplekit.functions.sql import literal
from samplekit.models import registry
from samplekit.models.baseline import fit_baseline
from samplekit.models.regressors import (
    DEFAULT_REGRESSOR_CONFIG,
    REGRESSOR_CONFIGS,
    TrainTestSplit,
    predicted,
    split_train_test,
)
from samplekit.models.ridge import rmse
from samplekit.operators.draw import draw_simple_sample
from samplekit.operators.rows import union_all
from samplekit.plans.features import sampled_line_features, build_training_set
from samplekit.plans.frame import join_by_person
from samplekit.plans.provider_files import build_corrected_labels
from samplekit.runs import Run, job
from samplekit.sources.scratch import (
    materialise,
    materialise_and_count,
    materialise_and_aggregate,
)
from samplekit.sources.warehouse import Warehouse

RETRAINING_DAYS = (date(2026, 3, 1), date(2026, 4, 1))
LABEL_PCTS = (10, 20, 40, 60, 80, 100)

_LEARNING_CURVE_SCHEMA = pa.schema(
    {
        "label_pct": pa.int32(),
        **dict.fromkeys(["n_people", "n_train", "n_test"], pa.int64()),
        **dict.fromkeys(["baseline_rmse", "model_rmse"], pa.float64()),
    }
)


@job
def release_model(
    spark: SparkSession,
    data_dir: str,
    *,
    labels_path: str,
    setting: str = DEFAULT_REGRESSOR_CONFIG,
    margin: float = registry.PROMOTION_MARGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and validate the next model version on the labels from ``label_table_upsert``.

    The training set is rebuilt to apply corrections and drop withdrawn labels. The version is
    promoted in ``output_dir`` if its test error is within ``margin`` times that of both the
    baseline and the production model. Returns all three predictions for each labelled line.
    """
    run = Run(spark, "release_model", output_dir)
    split = split_train_test(
        build_training_set(Warehouse(spark, data_dir, labels_path=labels_path))
    )
    return _compare_with_incumbent(
        run, registry.register(run, split.fit(setting), split, margin), split
    )


@job
def model_release_run(
    spark: SparkSession,
    data_dir: str,
    *,
    retraining_days: Sequence[date] = RETRAINING_DAYS,
    setting: str = DEFAULT_REGRESSOR_CONFIG,
    margin: float = registry.PROMOTION_MARGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Release a version trained on labels received before each retraining day, then on all labels.

    Each version is validated against the previous production model, as in ``release_model``.
    Features are computed once. A restarted run reuses the versions it has already registered.
    """
    run = Run(spark, "model_release_run", output_dir)
    if registry.get_latest_version(run.folder) and not run.has_design:
        raise ConflictError(f"{run.folder.path} holds the models of another job")
    run.fix_design(
        retraining_days=list(map(str, retraining_days)), setting=setting, margin=margin
    )
    warehouse = Warehouse(spark, data_dir)
    features_df = materialise(sampled_line_features(warehouse))

    def build_split_before(cutoff: date | None) -> TrainTestSplit:
        is_received = is_before_day("received_ts", cutoff) if cutoff else "true"
        source_dfs = (
            warehouse.read(name) for name in ("provider_returns", "provider_lines")
        )
        labels_df = build_corrected_labels(
            *(df.filter(is_received) for df in source_dfs)
        )
        return split_train_test(build_training_set(warehouse, features_df, labels_df))

    comparison_dfs = []
    for version, split in enumerate(
        parallel_map(spark, build_split_before, [*retraining_days, None]), 1
    ):
        if version > registry.get_latest_version(run.folder):
            registry.register(run, split.fit(setting), split, margin)
        comparison_dfs.append(
            _compare_with_incumbent(
                run, registry.get_release(run.folder, version), split
            )
        )
    return union_all(comparison_dfs)


def _compare_with_incumbent(
    run: Run, release: registry.Release, split: TrainTestSplit
) -> DataFrame:
    scored_df = predicted(
        registry.load(run.folder, release.version), split.lines, "candidate"
    )
    return predicted(
        registry.load(run.folder, release.incumbent), scored_df, "incumbent"
    ).selectExpr(
        f"{release.version} AS version_no",
        "msisdn",
        "split_name",
        "annual_income",
        f"{release.baseline.prediction} AS baseline",
        "candidate",
        "incumbent",
        f"{literal(release.promoted)} AS promoted",
    )


@job
def label_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    label_pcts: Sequence[int] = LABEL_PCTS,
    setting: str = DEFAULT_REGRESSOR_CONFIG,
    seed: str = defaults.AUDIT_SEED,
) -> DataFrame:
    """Refit the baseline and the production model on increasing percentages of labelled people.

    People are added in the published sampling order, so the subsets are nested. If the test error
    plateaus at the highest percentages, a larger submission would not improve the model.
    """
    split = split_train_test(build_training_set(Warehouse(spark, data_dir)))
    people_df, total_people = materialise_and_count(
        split.train.select("nik").distinct()
    )
    draw_order_df = draw_simple_sample(
        people_df, total_people, total_people, sha256_sampling_order("nik", seed)
    )
    sample_sizes = {pct: -(-total_people * pct // 100) for pct in label_pcts}
    train_df, line_counts = materialise_and_aggregate(
        join_by_person(split.train, draw_order_df, "inner"),
        **{
            str(pct): f"count_if(draw_no <= {n_people})"
            for pct, n_people in sample_sizes.items()
        },
    )

    def evaluate_subset(pct: int) -> dict:
        n_train = line_counts[str(pct)]
        row = {
            "label_pct": pct,
            "n_people": sample_sizes[pct],
            "n_train": n_train,
            "n_test": split.n_test,
        }
        if not (n_train and split.n_test):
            return row
        subset_df = train_df.filter(f"draw_no <= {sample_sizes[pct]}")
        baseline_rmse = rmse(fit_baseline(subset_df).prediction)
        metrics = (
            REGRESSOR_CONFIGS[setting]
            .fit(subset_df)
            .evaluate(split.test, baseline=baseline_rmse)
        )
        return row | {
            "baseline_rmse": metrics["baseline"],
            "model_rmse": metrics["rmse"],
        }

    return spark.createDataFrame(
        pa.Table.from_pylist(
            parallel_map(spark, evaluate_subset, sample_sizes), _LEARNING_CURVE_SCHEMA
        )
    )
