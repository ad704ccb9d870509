"""Detect calm and turbulent volatility regimes with a two-state hidden Markov model.

Emissions differ between states only in the variance of the daily return. Returns are normalised by
each symbol's baseline volatility so that one model fits all symbols. The previous day's rolling
volatility selects the transition probabilities. It is not used as an observation, because its
overlapping windows would make any series appear to have persistent regimes. The model is fitted
with the Baum-Welch algorithm and used only if it outperforms i.i.d. baselines.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    lag,
    least,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from pricebars import settings
from pricebars.functions.numeric import MIN_VOLATILITY
from pricebars.functions.ragged import Ragged, flat
from pricebars.operators.daily import (
    get_daily_bars,
    history_window,
    rolling_window,
    pack_histories,
    symbol_geometric_mean,
    unpack_histories,
    with_returns,
)
from pricebars.schema import DAY_KEY
from pricebars.sources.scratch import materialize

CALM, TURBULENT = 0, 1

# Cap moves at this multiple of baseline volatility so bad ticks are not fitted as their own state.
MOVE_CEILING = 5.0

# Thresholds that bucket lagged volatility into three levels, in multiples of baseline volatility.
LEVEL_BOUNDS = (1.0, 2.0)

MIN_MOVE_VARIANCE = 0.01
MIN_GAIN_PER_BAR = 2e-4


@dataclass(frozen=True)
class RegimeModel:
    """A transition matrix per volatility level and an emission variance per state."""

    transitions: np.ndarray
    variances: np.ndarray


INITIAL_MODEL = RegimeModel(
    transitions=np.array([[[0.98, 0.02], [0.05, 0.95]]] * (len(LEVEL_BOUNDS) + 1)),
    variances=np.array([0.9, 5.0]),
)


def label_regimes(bars: DataFrame, window: int = 5) -> DataFrame:
    """Label each daily bar with its ``regime`` and its probability of being turbulent.

    Labels have look-ahead bias: each uses both earlier and later bars. If the returns show no
    persistent regimes, all bars are labelled calm.
    """
    observations = materialize(_collect_observations(bars, window), "signs")
    model = fit_regimes(observations)
    chunk_size = settings.TASK_ROWS.of(bars.sparkSession)

    @arrow_udf("array<double>")
    def infer_turbulence(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for moves, levels, shape in _iter_history_chunks(batches, chunk_size):
            posteriors, _, _ = _infer_states(
                model, _compute_emission_densities(model, moves), levels, shape
            )
            yield shape.lists(posteriors[:, TURBULENT])

    all_calm = array_repeat(lit(0.0), F.size("date"))
    probability = (infer_turbulence("move", "level") if model else all_calm).alias(
        "prob_turbulent"
    )
    packed = observations.select(*DAY_KEY, "return_1d", f"vol_{window}d", probability)
    regime = when(col("prob_turbulent") > 0.5, "turbulent").otherwise("calm")
    return unpack_histories(packed).withColumn("regime", regime)


def fit_regimes(observations: DataFrame) -> RegimeModel | None:
    """Fit the model to convergence, or return ``None`` if it does not beat the i.i.d. baselines.

    Each iteration aggregates sufficient statistics over all histories. The loop terminates because
    the log-likelihood is bounded and must improve by a fixed tolerance on every iteration.
    """
    model, log_likelihood = INITIAL_MODEL, -np.inf
    while stats := _compute_sufficient_stats(observations, model):
        gain = stats["likelihood"][0] - log_likelihood
        log_likelihood = stats["likelihood"][0]
        if gain <= MIN_GAIN_PER_BAR * (stats["weights"].sum() + 1):
            return model if _beats_iid_baselines(stats) else None
        # Pseudocounts from the initial model keep estimates defined for empty states or levels.
        variances = (stats["squares"] + INITIAL_MODEL.variances) / (
            stats["weights"] + 1
        )
        transition_counts = (
            stats["switches"].reshape(-1, 2, 2) + INITIAL_MODEL.transitions
        )
        state_order = np.argsort(variances)
        transition_counts = transition_counts[:, state_order][:, :, state_order]
        model = RegimeModel(
            transition_counts / transition_counts.sum(axis=2, keepdims=True),
            np.maximum(variances[state_order], MIN_MOVE_VARIANCE),
        )
    return None


def _beats_iid_baselines(stats: dict[str, np.ndarray]) -> bool:
    """Check by BIC whether the model beats a single Gaussian and i.i.d. mixtures of its states."""
    count = stats["weights"].sum()
    if count < 2:
        return False
    gaussian_log_likelihood = (
        -0.5 * count * (1 + np.log(stats["squares"].sum() / count))
    )
    num_extra_params = 1 + INITIAL_MODEL.transitions.size // 2
    penalty = 0.5 * num_extra_params * np.log(count)
    return stats["likelihood"][0] - penalty > max(
        gaussian_log_likelihood, *stats["without_memory"]
    )


def _collect_observations(bars: DataFrame, window: int) -> DataFrame:
    """Build the model inputs, packed into one row per symbol.

    ``move`` is the normalised absolute return, null for a halt or a symbol's first bar. ``level``
    is the previous day's volatility bucket.
    """
    vol_col = f"vol_{window}d"
    abs_return = F.abs("return_1d")
    baseline_vol = col("usual")
    is_observed = (abs_return > MIN_VOLATILITY) & baseline_vol.isNotNull()
    prev_vol_ratio = coalesce(
        lag(vol_col).over(history_window()) / baseline_vol, lit(1.0)
    )
    observations = (
        with_returns(get_daily_bars(bars), clipped=True)
        .withColumn(vol_col, stddev_pop("return_1d").over(rolling_window(window)))
        .withColumn("usual", symbol_geometric_mean(col(vol_col)))
        .withColumn(
            "move",
            when(is_observed, least(abs_return / baseline_vol, lit(MOVE_CEILING))),
        )
        .withColumn(
            "level",
            sum((prev_vol_ratio >= bound).cast("int") for bound in LEVEL_BOUNDS),
        )
    )
    return pack_histories(observations, "return_1d", vol_col, "move", "level")


def _compute_sufficient_stats(
    observations: DataFrame, model: RegimeModel
) -> dict[str, np.ndarray]:
    mixtures = [
        (1 - weight, weight) for weight in (0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.75)
    ]
    chunk_size = settings.TASK_ROWS.of(observations.sparkSession)

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for moves, levels, shape in _iter_history_chunks(
            (batch.columns for batch in batches), chunk_size
        ):
            evidence, is_observed = _compute_emission_densities(
                model, moves
            ), ~np.isnan(moves)
            posteriors, transition_counts, log_likelihood = _infer_states(
                model, evidence, levels, shape
            )
            stats = {
                "weights": posteriors[is_observed].sum(axis=0),
                "squares": posteriors[is_observed].T @ moves[is_observed] ** 2,
                "switches": transition_counts,
                "likelihood": log_likelihood,
                "without_memory": [
                    np.log(evidence @ mixture).sum() for mixture in mixtures
                ],
            }
            flattened = [np.ravel(total) for total in stats.values()]
            yield pa.record_batch({"name": list(stats), "values": flattened})

    totals = (
        observations.select("move", "level")
        .mapInArrow(compute_partial_stats, "name string, values array<double>")
        .select("name", posexplode("values"))
        .groupBy("name", "pos")
        .sum("col")
        .collect()
    )
    return {
        name: np.array([total for _, _, total in entries])
        for name, entries in groupby(sorted(totals), key=itemgetter(0))
    }


def _iter_history_chunks(
    batches: Iterator[Sequence[pa.Array]], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, Ragged]]:
    """Yield ``(moves, levels, shape)`` in chunks of about ``size`` bars, keeping histories whole.

    Chunking limits memory use: a batch may hold thousands of histories, and inference needs about
    20 times the memory of its input.
    """
    for moves, levels in batches:
        for chunk in Ragged.of(moves).slices(size):
            yield flat(moves[chunk]), flat(levels[chunk]), Ragged.of(moves[chunk])


def _compute_emission_densities(model: RegimeModel, moves: np.ndarray) -> np.ndarray:
    """Return each state's emission density per move, up to a constant, or 1 for missing moves."""
    densities = np.exp(-0.5 * moves[:, None] ** 2 / model.variances) / np.sqrt(
        model.variances
    )
    return np.nan_to_num(densities, nan=1.0) + 1e-300


def _infer_states(
    model: RegimeModel, evidence: np.ndarray, levels: np.ndarray, shape: Ragged
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return state posteriors per bar, expected transition counts per level and the log-likelihood.

    Runs the forward-backward algorithm on the emission densities in ``evidence``, vectorised across
    histories.
    """
    starts = shape.starts
    transitions = model.transitions[levels]
    step_indices = [
        starts[shape.lengths > step] + step for step in range(shape.lengths.max())
    ]

    switch_probs = INITIAL_MODEL.transitions[0, [TURBULENT, CALM], [CALM, TURBULENT]]
    prior = switch_probs / switch_probs.sum()
    forward = np.empty_like(evidence)
    scale = np.empty((len(evidence), 1))
    for step, idx in enumerate(step_indices):
        if step:
            prior = np.einsum("bi,bij->bj", forward[idx - 1], transitions[idx])
        joint = prior * evidence[idx]
        scale[idx] = total = joint.sum(axis=1, keepdims=True)
        forward[idx] = joint / total

    scaled_evidence = evidence / scale
    backward = np.ones_like(evidence)
    for idx in reversed(step_indices[1:]):
        backward_message = scaled_evidence[idx] * backward[idx]
        backward[idx - 1] = np.einsum("bij,bj->bi", transitions[idx], backward_message)

    weighted_backward = scaled_evidence * backward
    has_previous = shape.positions > 0
    transition_counts = np.empty_like(model.transitions)
    for level, matrix in enumerate(model.transitions):
        idx = np.flatnonzero(has_previous & (levels == level))
        transition_counts[level] = matrix * (
            forward[idx - 1].T @ weighted_backward[idx]
        )
    return np.minimum(forward * backward, 1.0), transition_counts, np.log(scale).sum()
