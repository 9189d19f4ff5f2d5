"""K-means segmentation of lines by network usage."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession

from samplekit.concurrency import parallel_map
from samplekit.errors import SourceError
from samplekit.functions.sql import is_in, literal, named_columns
from samplekit.models.inputs import (
    LOG_INPUTS,
    repartition_deterministically,
    with_feature_vector,
)
from samplekit.operators.rows import collect_summary, collect_aggregates
from samplekit.plans.features import USAGE_FEATURES, base_features
from samplekit.runs import Run, job
from samplekit.sources.files import Folder
from samplekit.sources.scratch import (
    materialise,
    materialise_and_count,
    materialise_and_aggregate,
)
from samplekit.sources.warehouse import Warehouse

Point = list[float]

_RESTARTS = 3
# Grid cell width in standard deviations. Segments are several times wider.
_GRID_STEP = 0.25
_MAX_MISPLACED_SHARE = 0.01
_POINT_EXPR = f"array({', '.join(USAGE_FEATURES)})"


@dataclass(frozen=True)
class Segmentation:
    """Fitted parameters for assigning lines to segments.

    ``scaling`` holds each log feature's mean and standard deviation. A line is assigned to the
    nearest of the ``centres``; ``means`` are the segment centroids, which lie very close to them.
    """

    scaling: dict[str, list[float]]
    centres: list[Point]
    means: list[Point]

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "Segmentation":
        """Load the latest segmentation that :func:`usage_segments` saved in ``output_dir``."""
        folder = Folder(spark, output_dir)
        if not (filenames := folder.names_in("segmentations")):
            raise SourceError(f"no segmentation is stored in {folder.path}")
        return cls(**folder.read_json(f"segmentations/{filenames[-1]}"))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Return each line's 1-based ``segment`` and its ``distance`` to that segment's mean."""
        points_df = _standardise_features(features_df, self.scaling)
        distance_expr = f"sqrt(get({_squared_distances(self.means)}, segment - 1))"
        return points_df.selectExpr(
            "*", f"{_nearest_centre(self.centres)} AS segment"
        ).selectExpr("msisdn", "segment", f"{distance_expr} AS distance")


@job
def usage_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster all accounts into usage segments with k-means, numbered by ascending revenue.

    The segments can be used as strata. Their means and scaling are saved under ``segmentations``
    so that new lines can be assigned without refitting.
    """
    run = Run(spark, "usage_segments", output_dir)
    log_exprs = {name: LOG_INPUTS[name] for name in USAGE_FEATURES}
    scaling_aggs = {
        name: f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
        for name, x in log_exprs.items()
    }
    features_df, scaling = materialise_and_aggregate(
        base_features(Warehouse(spark, data_dir)), n_lines="count(*)", **scaling_aggs
    )
    centres, means = [], []
    if scaling.pop("n_lines"):
        points_df = materialise(
            _standardise_features(features_df, scaling).drop("msisdn")
        )
        # MLlib fails if it ends up with a single centre.
        can_split = n_segments > 1 and any(stddev for _, stddev in scaling.values())
        initial_centres = (
            _find_initial_centres(points_df, n_segments)
            if can_split
            else [[0.0] * len(scaling)]
        )
        centres, means = _refine_centres(points_df, initial_centres, n_segments)
    segmentation = Segmentation(scaling, centres, means)
    run.folder.create_json(f"segmentations/{run.run_id}.json", asdict(segmentation))
    return segmentation.assign(features_df)


def _standardise_features(
    features_df: DataFrame, scaling: dict[str, list[float]]
) -> DataFrame:
    z_scores = {
        name: (
            f"({LOG_INPUTS[name]} - {literal(mean)}) / {literal(stddev)}"
            if stddev
            else "0D"
        )
        for name, (mean, stddev) in scaling.items()
    }
    return features_df.select("msisdn", *named_columns(**z_scores))


def _find_initial_centres(points_df: DataFrame, k: int) -> list[Point]:
    """Run k-means on a coarse, count-weighted grid to avoid repeated scans of the full dataset."""
    grid_exprs = {
        name: f"rint({name} / {_GRID_STEP}) * {_GRID_STEP}" for name in USAGE_FEATURES
    }
    cells_df, n_cells = materialise_and_count(
        points_df.groupBy(*named_columns(**grid_exprs)).count()
    )
    vectors_df = with_feature_vector(
        repartition_deterministically(cells_df, n_cells, USAGE_FEATURES), USAGE_FEATURES
    )
    # The block solver fails if initialisation finds fewer than k distinct centres.
    options = {"k": k, "tol": 0.01, "weightCol": "count", "solver": "row"}
    models = parallel_map(
        points_df.sparkSession,
        lambda seed: KMeans(seed=seed, **options).fit(vectors_df),
        range(_RESTARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _refine_centres(
    points_df: DataFrame, centres: list[Point], k: int
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd iterations on all lines until no segment is missing and few would be reassigned.

    Each iteration lowers the sum of squared distances, so the loop ends, usually after one or two.
    """
    aggs = named_columns(
        mean="array(" + ", ".join(f"avg({name})" for name in USAGE_FEATURES) + ")",
        divisible=" OR ".join(f"min({name}) < max({name})" for name in USAGE_FEATURES),
    )
    while True:
        assigned_df = points_df.selectExpr("*", f"{_nearest_centre(centres)} AS number")
        segments = collect_summary(assigned_df.groupBy("number").agg(*aggs))
        segments.sort(key=lambda segment: segment["mean"])
        centres = [centres[segment["number"] - 1] for segment in segments]
        means = [segment["mean"] for segment in segments]

        splittable_ids = [
            segment["number"] for segment in segments if segment["divisible"]
        ]
        if len(segments) < k and splittable_ids:
            centres = [
                *means,
                _find_farthest_point(
                    assigned_df.filter(is_in("number", splittable_ids)), means
                ),
            ]
            continue
        misplaced_share = (
            f"avg(int({_nearest_centre(centres)} <> {_nearest_centre(means)}))"
        )
        if (
            collect_aggregates(points_df, share=misplaced_share)["share"]
            <= _MAX_MISPLACED_SHARE
        ):
            return centres, means
        centres = means


def _find_farthest_point(points_df: DataFrame, centres: Sequence[Point]) -> Point:
    sort_key = (
        f"struct(array_min({_squared_distances(centres)}), {_POINT_EXPR} AS point)"
    )
    return collect_aggregates(points_df, farthest=f"max({sort_key}).point")["farthest"]


def _squared_distances(centres: Sequence[Point]) -> str:
    def squared_distance(centre: Point) -> str:
        offsets = (
            f"({name} - {literal(coord)})"
            for name, coord in zip(USAGE_FEATURES, centre)
        )
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    return f"CAST(array({', '.join(map(squared_distance, centres))}) AS ARRAY<DOUBLE>)"


def _nearest_centre(centres: Sequence[Point]) -> str:
    distances = _squared_distances(centres)
    return f"int(array_position({distances}, array_min({distances})))"
