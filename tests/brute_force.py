"""Brute-force reference implementations used to verify the Spark algorithms."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import count

import numpy as np

NUMERIC = "arpu data_kb bundle_tier roaming_events topup_count topup_amount tenure_days".split()
DEVICES = ["basic", "mid", "high", "flagship"]


def apportion(weights: dict, slots: int) -> dict:
    total_weight = sum(weights.values())
    shares = {
        cell: Fraction(slots * weight, total_weight) for cell, weight in weights.items()
    }
    quotas = {cell: int(share) for cell, share in shares.items()}
    by_remainder = sorted(weights, key=lambda cell: (quotas[cell] - shares[cell], cell))
    for cell in by_remainder[: slots - sum(quotas.values())]:
        quotas[cell] += 1
    return quotas


def apportion_capped(weights: dict, capacities: dict, slots: int) -> dict:
    """Return each cell's quota and the iteration in which it was capped (``None`` if uncapped)."""
    capped = {}
    for iteration in count(1):
        uncapped_weights = {
            cell: weight for cell, weight in weights.items() if cell not in capped
        }
        remaining_slots = slots - sum(capacities[cell] for cell in capped)
        newly_capped = [
            cell
            for cell, weight in uncapped_weights.items()
            if Fraction(remaining_slots * weight, sum(uncapped_weights.values()))
            >= capacities[cell]
        ]
        if not newly_capped:
            return capped | {
                cell: (n, None)
                for cell, n in apportion(uncapped_weights, remaining_slots).items()
            }
        capped |= {cell: (capacities[cell], iteration) for cell in newly_capped}


def components(edges) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    connected_components = []
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        connected_components.append(component)
    return connected_components


def rake(lines: list[dict], respondents: list[dict], margins) -> dict[str, float]:
    observed_categories = {
        margin: {row[margin] for row in respondents} for margin in margins
    }
    population = [
        row
        for row in lines
        if all(row[margin] in observed_categories[margin] for margin in margins)
    ]
    targets = {margin: Counter(row[margin] for row in population) for margin in margins}
    weights = {row["msisdn"]: 1.0 for row in respondents}

    def sum_weights(margin):
        weighted_totals = Counter()
        for row in respondents:
            weighted_totals[row[margin]] += weights[row["msisdn"]]
        return weighted_totals

    for _ in range(100):
        for margin in margins:
            weighted_totals = sum_weights(margin)
            for row in respondents:
                weights[row["msisdn"]] *= (
                    targets[margin][row[margin]] / weighted_totals[row[margin]]
                )
        relative_errors = [
            n / targets[m][value] - 1
            for m in margins
            for value, n in sum_weights(m).items()
        ]
        if all(abs(error) <= 1e-6 for error in relative_errors):
            break
    return weights


def model_inputs(rows: list[dict], feature_names=(*NUMERIC, *DEVICES)) -> np.ndarray:
    def encode_feature(row, name):
        if name in DEVICES:
            return float(row["device_segment"] == name)
        return np.log1p(max(row[name] or 0, 0))

    return np.array(
        [[encode_feature(row, name) for name in feature_names] for row in rows]
    )


def ridge_predictions(
    rows: list[dict], feature_names=(*NUMERIC, *DEVICES)
) -> np.ndarray:
    """Predict log income by least squares on the train split plus one L2 penalty row per feature."""
    design_matrix = np.c_[np.ones(len(rows)), model_inputs(rows, feature_names)]
    is_train = np.array([row["split_name"] == "train" for row in rows])
    target = np.log([float(row["annual_income"]) for row in rows])
    augmented_design = np.r_[
        design_matrix[is_train], np.eye(len(feature_names) + 1)[1:]
    ]
    return (
        design_matrix
        @ np.linalg.lstsq(
            augmented_design, np.r_[target[is_train], np.zeros(len(feature_names))]
        )[0]
    )
