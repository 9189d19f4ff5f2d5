"""File-based registry of versioned income models, with validation before promotion.

A version is committed by its model card, which is written last and records the promotion decision.
A rejected version or an interrupted run therefore leaves the live model unchanged.
"""

from dataclasses import asdict, dataclass
from typing import Any

from samplekit.errors import SourceError
from samplekit.models.baseline import fit_baseline
from samplekit.models.regressors import IncomeModel, RegressorConfig, TrainTestSplit
from samplekit.models.ridge import LinearFit, rmse
from samplekit.plans.features import FEATURES
from samplekit.runs import Run
from samplekit.sources.files import Folder

PROMOTION_MARGIN = 1.05


@dataclass(frozen=True)
class Release:
    """A registered version, with the baseline and the live version it was evaluated against."""

    version: int
    promoted: bool
    baseline: LinearFit
    incumbent: int | None
    metrics: dict[str, Any]


def register(
    run: Run,
    model: IncomeModel | None,
    split: TrainTestSplit,
    margin: float = PROMOTION_MARGIN,
    **extra_metrics: Any,
) -> Release:
    """Validate a model and register it, with the result, as the next version in the run's folder.

    It is promoted if its test RMSE is at most ``margin`` times that of both the refitted baseline
    and the live model. The version is rejected if there is no model or the test split is empty.
    """
    version = get_latest_version(run.folder) + 1
    incumbent = get_live_version(run.folder)
    baseline = fit_baseline(split.train)
    model_metadata = None
    metrics = {"n_train": split.n_train, **extra_metrics}
    if model:
        model_metadata = {
            "location": f"models/{version:05d}-{run.run_id}",
            "setting": asdict(model.setting),
            "log_income_range": [model.lowest, model.highest],
        }
        model.regressor.save(f"{run.folder.path}/{model_metadata['location']}")
        metrics["test"] = model.evaluate(
            split.test, baseline_rmse=rmse(baseline.prediction)
        )
    if promoted := bool(model and split.n_test):
        benchmark_rmses = [metrics["test"]["baseline_rmse"]]
        if incumbent:
            benchmark_rmses.append(
                load(run.folder, incumbent).evaluate(split.test)["rmse"]
            )
            metrics["test"]["incumbent_rmse"] = benchmark_rmses[-1]
        promoted = metrics["test"]["rmse"] <= margin * min(benchmark_rmses)

    release = Release(version, promoted, baseline, incumbent, metrics)
    model_card = {
        **asdict(release),
        "margin": margin,
        "features": FEATURES,
        "model": model_metadata,
        "scope": "learnt from declared incomes, which cover formal earners only",
    }
    run.folder.create_json(_model_card_path(version), model_card)
    run.record(
        "registered", warn=not promoted, version=version, promoted=promoted, **metrics
    )
    return release


def get_latest_version(folder: Folder) -> int:
    """Return the highest registered version, or 0 if there is none."""
    return len(folder.names_in("model_cards"))


def get_live_version(folder: Folder) -> int | None:
    """Return the latest promoted version, or None if there is none."""
    versions = range(get_latest_version(folder), 0, -1)
    return next(
        (
            version
            for version in versions
            if _read_model_card(folder, version)["promoted"]
        ),
        None,
    )


def get_release(folder: Folder, version: int) -> Release:
    """Return the promotion status and validation results of a registered version."""
    model_card = _read_model_card(folder, version)
    baseline = LinearFit(**model_card["baseline"])
    return Release(
        version,
        model_card["promoted"],
        baseline,
        model_card["incumbent"],
        model_card["metrics"],
    )


def load(folder: Folder, version: int | None) -> IncomeModel | None:
    """Load a version's model. Return None if ``version`` is None or had no training data."""
    if (
        version is None
        or (model_metadata := _read_model_card(folder, version)["model"]) is None
    ):
        return None
    config = RegressorConfig(**model_metadata["setting"])
    regressor = config.load(f"{folder.path}/{model_metadata['location']}")
    return IncomeModel(config, regressor, *model_metadata["log_income_range"])


def load_scoring_model(
    folder: Folder, version: int | None = None
) -> tuple[IncomeModel, int]:
    """Load a model for scoring and return it with its version. Defaults to the live version."""
    version = version or get_live_version(folder)
    if not (model := load(folder, version)):
        raise SourceError(
            f"{folder.path} has no such model, or none that passed validation"
        )
    return model, version


def _read_model_card(folder: Folder, version: int) -> dict[str, Any]:
    if not folder.has(_model_card_path(version)):
        raise SourceError(f"version {version} is not registered in {folder.path}")
    return folder.read_json(_model_card_path(version))


def _model_card_path(version: int) -> str:
    return f"model_cards/{version:05d}.json"
