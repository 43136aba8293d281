"""Probabilistic record linkage for duplicate patients, tolerating changed surnames, typos and mistyped birth dates.

Implements Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each field of a pair gets a comparison level:
``equal``, ``close``, ``different``, or null if a value is missing. A level's weight depends on its rate among matches
(the m probability) relative to its rate among non-matches (the u probability). The u probabilities are estimated from
the data, with a term frequency adjustment for equal names and birth dates, so placeholder values carry little weight.
The m probabilities and the number of duplicates are learned without labels by expectation maximization (EM).

Two records are compared if they share a block. A block's key values put an upper bound on the match weight of any pair
in it, so a block is pruned exactly when that bound is too low. This holds for blocks of any size and loses no pairs.

The number of pairs grows faster than the number of patients, because distinct names and birth dates are limited.
Records are therefore shuffled by blocking key and compared in place: tasks emit only counts and likely duplicates.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from careledger.operators.identity import IDENTITY_COLUMNS
from careledger.operators.joins import skew_join, split_by_hot_keys
from careledger.sources.scratch import staged

LEVELS = ("equal", "close", "different")
_SWAPPED_NAMES = "a.first_name = b.last_name AND a.last_name = b.first_name"
# For each field, the SQL condition under which two unequal values count as close.
CLOSE = {
    "first_name": f"levenshtein(a.first_name, b.first_name, 2) >= 0 OR {_SWAPPED_NAMES}",
    "last_name": f"levenshtein(a.last_name, b.last_name, 2) >= 0 OR {_SWAPPED_NAMES}",
    "dob": "levenshtein(a.dob, b.dob, 1) >= 0 OR a.dob = concat(left(b.dob, 4), right(b.dob, 3), substr(b.dob, 5, 3))",
    "gender": "false",
    "channel": "false",
}
_INITIALS = "left({side}.first_name, 1), left({side}.last_name, 1)"
# Blocking rules: the identity fields that must be equal, mapped to any additional blocking key expressions.
BLOCKS = {
    ("first_name", "last_name", "dob"): (),
    ("first_name", "last_name"): (),
    ("first_name", "dob"): (),
    ("last_name", "dob"): (),
    ("dob",): (f"least({_INITIALS})", f"greatest({_INITIALS})"),
}
# EM is initialized with these m probabilities and one duplicate per patient. It trains on every pair whose match
# probability under that initial model is at least LEARNING_PROBABILITY.
STARTING_RATES = dict(zip(LEVELS, (0.8, 0.1, 0.1)))
LEARNING_PROBABILITY = 0.1

LevelRates = dict[str, dict[str, float]]


class MatchModel(NamedTuple):
    """Model parameters: m (``rates``) and u (``stranger_rates``) probabilities, and duplicate pair and patient counts."""

    rates: LevelRates
    stranger_rates: LevelRates
    duplicates: float
    population: int

    @property
    def prior_odds(self) -> float:
        """The odds that two randomly chosen patient records are a match."""
        return self.duplicates / math.comb(self.population, 2)


def prepare_comparison_fields(patients: DataFrame) -> DataFrame:
    """Normalize the comparison fields and add, for each identity field, the number of patients sharing its value."""
    records = with_frequencies = staged(
        patients.filter("patient_id != ''").selectExpr(
            "patient_id",
            "nullif(lower(first_name), '') AS first_name",
            "nullif(lower(last_name), '') AS last_name",
            "string(dob) AS dob",
            "nullif(left(gender, 1), '') AS gender",
            "nullif(preferred_channel, '') AS channel",
        )
    )
    for field in IDENTITY_COLUMNS:
        # Materialize the counts so Spark knows how small they are and can broadcast them instead of shuffling patients.
        frequencies = staged(
            records.groupBy(field).agg(F.count("*").alias(f"{field}_holders"))
        )
        with_frequencies = skew_join(
            with_frequencies, frequencies, [field], "left", spread_by=["patient_id"]
        )
    return staged(with_frequencies)


def generate_candidate_pairs(
    records: DataFrame, model: MatchModel, min_probability: float
) -> DataFrame:
    """Return the pairs ``id_a`` < ``id_b`` from every block in which a pair could reach ``min_probability``."""
    return _generate_candidate_records(records, model, min_probability).selectExpr(
        "a.patient_id AS id_a", "b.patient_id AS id_b"
    )


def _blocking_predicates(model: MatchModel, min_probability: float) -> list[str]:
    """Return one SQL predicate per blocking rule that is true if the block of record ``a`` must be searched.

    A pair with an additional equal field also falls in the block keyed on all its equal fields, so a block's upper
    bound can assume the other identity fields are unequal. More frequent key values lower the bound, which is what
    prunes large blocks.
    """

    def max_field_weight(field: str) -> float:
        levels = LEVELS[1:] if field in IDENTITY_COLUMNS else LEVELS
        return max(
            0,
            *(
                math.log2(
                    model.rates[field][level] / model.stranger_rates[field][level]
                )
                for level in levels
            ),
        )

    # The margins allow for rounding in the reported match weight and probability.
    threshold = max(min_probability - 0.0001, 1e-300)
    min_weight = math.log2(threshold / (1 - threshold) / model.prior_odds) - 0.01
    predicates = {}
    for key_fields in BLOCKS:
        key_weights = (
            f"log2({model.rates[field]['equal'] * model.population} / a.{field}_holders)"
            for field in key_fields
        )
        upper_bound = f"{' + '.join(key_weights)} + {sum(max_field_weight(field) for field in CLOSE if field not in key_fields)}"
        predicates[key_fields] = f"({upper_bound} >= {min_weight})"

    def get_broader_predicates(key_fields: tuple[str, ...]) -> list[str]:
        return [
            predicates[fields]
            for fields, extra_keys in BLOCKS.items()
            if set(fields) < set(key_fields) and not extra_keys
        ]

    # Skip a block if a broader block containing it is searched, since it would add no new pairs.
    return [
        " AND NOT ".join([predicates[key_fields], *get_broader_predicates(key_fields)])
        for key_fields in BLOCKS
    ]


def _generate_candidate_records(
    records: DataFrame, model: MatchModel, min_probability: float
) -> DataFrame:
    """Return records ``a`` and ``b`` for each pair of ``generate_candidate_pairs``, in their block's partition.

    A pair that shares several searched blocks is assigned to the first, which deduplicates pairs without a shuffle.
    """
    block_exprs, same_block_conditions = [], []
    for (key_fields, extra_keys), predicate in zip(
        BLOCKS.items(), _blocking_predicates(model, min_probability)
    ):
        key_templates = [*(f"{{side}}.{field}" for field in key_fields), *extra_keys]
        keys_a, keys_b = (
            [template.format(side=side) for template in key_templates] for side in "ab"
        )
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys_a)
        block_exprs.append(
            f"IF({keys_not_null} AND {predicate}, xxhash64({', '.join(keys_a)}), NULL)"
        )
        same_block_conditions.append(
            " AND ".join(
                [
                    *(f"{key_a} = {key_b}" for key_a, key_b in zip(keys_a, keys_b)),
                    predicate,
                ]
            )
        )
    blocked = records.selectExpr("struct(*) AS a").selectExpr(
        "a",
        "a.patient_id AS id_a",
        f"posexplode(array({', '.join(block_exprs)})) AS (kind, block)",
    )
    block_keys = ["block", "kind"]
    hot_blocks, regular_blocks = split_by_hot_keys(
        blocked.filter("block IS NOT NULL"),
        block_keys,
        spread_by=["id_a"],
        multiplies=True,
    )
    with_members = regular_blocks.withColumn(
        "members", F.collect_list("a").over(Window.partitionBy(*block_keys))
    )
    hot_blocks_b = hot_blocks.withColumnsRenamed({"a": "b", "id_a": "id_b"})
    hot_pairs = skew_join(
        hot_blocks,
        hot_blocks_b,
        block_keys,
        "inner",
        spread_by=["id_a"],
        spread_right_by=["id_b"],
    )
    pairs = with_members.selectExpr("kind", "a", "explode(members) AS b").union(
        hot_pairs.select("kind", "a", "b")
    )
    first_rule_cases = " ".join(
        f"WHEN {condition} THEN {rule_index}"
        for rule_index, condition in enumerate(same_block_conditions)
    )
    return pairs.filter(
        f"a.patient_id < b.patient_id AND kind = CASE {first_rule_cases} END"
    ).drop("kind")


def _comparison_level_exprs() -> list[str]:
    return [
        f"CASE WHEN a.{field} = b.{field} THEN 'equal' WHEN {is_close} THEN 'close'"
        f" WHEN a.{field} != b.{field} THEN 'different' END AS {field}"
        for field, is_close in CLOSE.items()
    ]


def _estimate_level_rates(
    patterns: Sequence[Row], weights: Sequence[float]
) -> LevelRates:
    """Return each field's weighted level proportions, smoothed with a pseudocount of 0.5 so that none is zero."""
    rates = {}
    for field in CLOSE:
        level_counts = Counter(dict.fromkeys(LEVELS, 0.5))
        for pattern, weight in zip(patterns, weights):
            if pattern[field]:
                level_counts[pattern[field]] += weight
        rates[field] = {
            level: count / level_counts.total() for level, count in level_counts.items()
        }
    return rates


def _estimate_non_match_rates(records: DataFrame, population: int) -> LevelRates:
    """Estimate the u probabilities from random pairs, sampling one pair per hash bucket."""
    record = F.struct("patient_id", *CLOSE)
    sort_key = F.hash("patient_id")
    patterns = (
        records.groupBy(F.pmod(F.xxhash64("patient_id"), F.lit(population // 2)))
        .agg(
            F.min_by(record, sort_key).alias("a"), F.max_by(record, sort_key).alias("b")
        )
        .filter("a.patient_id != b.patient_id")
        .selectExpr(*_comparison_level_exprs())
        .groupBy(*CLOSE)
        .count()
        .collect()
    )
    return _estimate_level_rates(patterns, [pattern["count"] for pattern in patterns])


def _log2_likelihood_sql(rates: Mapping[str, Mapping[str, float | str]]) -> str:
    """Build SQL for the log2 likelihood of a row's comparison levels. Null levels contribute 0."""
    cases = {
        field: " ".join(
            f"WHEN '{level}' THEN log2({rate})" for level, rate in levels.items()
        )
        for field, levels in rates.items()
    }
    return " + ".join(
        f"CASE {field} {when_clauses} ELSE 0 END"
        for field, when_clauses in cases.items()
    )


def _join_pair_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    for side, other_side in (("a", "b"), ("b", "a")):
        side_records = records.selectExpr(
            f"patient_id AS id_{side}", f"struct(*) AS {side}"
        )
        pairs = skew_join(
            pairs, side_records, [f"id_{side}"], "inner", spread_by=[f"id_{other_side}"]
        )
    return pairs


def compare_pairs(pairs: DataFrame, records: DataFrame, model: MatchModel) -> DataFrame:
    """Return the comparison levels and their non-match log2 likelihood for each (``id_a``, ``id_b``) pair."""
    return _compare_records(_join_pair_records(pairs, records), model)


def _compare_records(pairs: DataFrame, model: MatchModel) -> DataFrame:
    u_rates = model.stranger_rates
    tf_adjusted_rates = {
        field: {**u_rates[field], "equal": f"a.{field}_holders / {model.population}"}
        for field in IDENTITY_COLUMNS
    }
    name_a, name_b = (
        f"concat({side}.first_name, ' ', {side}.last_name)" for side in "ab"
    )
    return pairs.selectExpr("*", *_comparison_level_exprs()).selectExpr(
        "a.patient_id AS patient_id_a",
        "b.patient_id AS patient_id_b",
        *CLOSE,
        f"(a.dob = b.dob AND levenshtein({name_a}, {name_b}, 1) >= 0) IS NOT TRUE AS missed_by_rules",
        f"{_log2_likelihood_sql({**u_rates, **tf_adjusted_rates})} AS stranger_bits",
    )


def fit_match_model(records: DataFrame) -> MatchModel:
    """Fit the model by EM over pair counts for each combination of comparison levels and rounded ``stranger_bits``.

    There are at most a few thousand combinations, regardless of the number of pairs.
    """
    population = max(records.count(), 2)
    u_rates = _estimate_non_match_rates(records, population)
    model = MatchModel(
        dict.fromkeys(CLOSE, STARTING_RATES), u_rates, population, population
    )
    comparisons = _compare_records(
        _generate_candidate_records(records, model, LEARNING_PROBABILITY), model
    )
    counts = comparisons.groupBy(*CLOSE, F.round("stranger_bits").alias("bits")).count()
    patterns = sorted((pattern.asDict() for pattern in counts.collect()), key=str)
    for _ in range(200):
        expected_matches = []
        for pattern in patterns:
            match_likelihood = math.prod(
                model.rates[field].get(pattern[field], 1) for field in CLOSE
            )
            odds = model.prior_odds * match_likelihood / 2 ** pattern["bits"]
            expected_matches.append(pattern["count"] * odds / (1 + odds))
        previous, model = model, model._replace(
            rates=_estimate_level_rates(patterns, expected_matches),
            duplicates=0.5 + sum(expected_matches),
        )
        if math.isclose(previous.duplicates, model.duplicates, rel_tol=1e-7):
            break
    return model


def score_pairs(pairs: DataFrame, records: DataFrame, model: MatchModel) -> DataFrame:
    """Return the comparison levels, match weight in bits and match probability for each (``id_a``, ``id_b``) pair."""
    return _add_match_scores(compare_pairs(pairs, records, model), model)


def _add_match_scores(comparisons: DataFrame, model: MatchModel) -> DataFrame:
    probability = f"round(1 / (1 + {1 / model.prior_odds}D * pow(2, -match_weight)), 4) AS match_probability"
    return (
        comparisons.selectExpr(
            "*",
            f"round({_log2_likelihood_sql(model.rates)} - stranger_bits, 2) AS match_weight",
        )
        .selectExpr("* EXCEPT (stranger_bits)", probability)
        .withColumnsRenamed({field: f"{field}_level" for field in CLOSE})
    )


def find_likely_duplicates(
    patients: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return all pairs of cleaned patients that share a block and reach ``min_probability``, as in ``score_pairs``.

    ``missed_by_rules`` flags pairs that the deterministic rule (same birth date, name within one edit) would miss.
    """
    records = prepare_comparison_fields(patients)
    model = fit_match_model(records)
    scored = _add_match_scores(
        _compare_records(
            _generate_candidate_records(records, model, min_probability), model
        ),
        model,
    )
    # Avoid a plain filter: Spark would push it below the scoring projection and recompute every level many times.
    return scored.select(
        F.inline(
            F.when(
                F.col("match_probability") >= min_probability, F.array(F.struct("*"))
            )
        )
    )
