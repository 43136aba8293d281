"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.operators.joins import skew_join
from careledger.sources.scratch import checkpoint_dataframe

# Long strings are processed in chunks of this many code points.
CHUNK = 512


def _deletion_variant_sql(text: str, position: str) -> str:
    """Return SQL that deletes the code point at the 1-based ``position``. Position 0 leaves the text unchanged."""
    return f"IF({position} = 0, {text}, overlay({text}, '', {position}, 1))"


def _hash_deletion_variants(distinct_texts: DataFrame) -> DataFrame:
    """Hash each text unchanged, and with one code point deleted from each run (``dropped`` to ``run_end``).

    A variant's hash combines the modified chunk with the hashes of its prefix and suffix. A long text is therefore
    scanned once per chunk rather than once per code point, and the unchanged text gets one hash per chunk.
    """
    chunks = distinct_texts.selectExpr(
        "*", f"explode(sequence(0, length(text), {CHUNK})) AS skipped"
    ).selectExpr(
        "spelling",
        "skipped",
        "xxhash64(block, left(text, skipped)) AS prefix",
        f"substr(text, skipped + 1, {CHUNK + 1}) AS chunk",
        f"xxhash64(substr(text, skipped + {CHUNK + 1})) AS whole_suffix",
        f"xxhash64(substr(text, skipped + {CHUNK + 2})) AS suffix",
    )
    full_text_hash_sql = f"xxhash64(prefix, left(chunk, {CHUNK}), whole_suffix)"
    length_after_run_sql = (
        "length(trim(LEADING substr(chunk, place, 1) FROM substr(chunk, place)))"
    )
    return (
        chunks.selectExpr(
            "*", f"explode(sequence(0, least(length(chunk), {CHUNK}))) AS place"
        )
        .filter("place <= 1 OR substr(chunk, place, 1) != substr(chunk, place - 1, 1)")
        .selectExpr(
            f"IF(place = 0, {full_text_hash_sql}, xxhash64(prefix, {_deletion_variant_sql('chunk', 'place')}, suffix)) AS variant",
            "IF(place = 0, 0, skipped + place) AS dropped",
            f"skipped + length(chunk) - {length_after_run_sql} AS run_end",
            "spelling",
        )
    )


def find_pairs_within_one_edit(df: DataFrame) -> DataFrame:
    """Find all pairs within one edit in each block, given rows of ``id``, ``block`` and non-empty ``text``.

    Returns ``id_a`` < ``id_b``, ``block`` and ``edit_distance``. Two different texts are one edit apart if and only if
    deleting a code point from one gives the other, or deleting the same position from both makes them equal. Each
    distinct text is hashed unchanged and with one deletion per run of repeated code points. The hashes are self-joined
    and candidates are verified against the texts. Cost scales with text length and true matches, not with block size.
    """
    hashed_df = checkpoint_dataframe(
        df.withColumn("spelling", F.xxhash64("block", "text"))
    )
    distinct_texts = hashed_df.groupBy("spelling", "block", "text").count()
    variants = _hash_deletion_variants(distinct_texts)
    runs_overlap_sql = "greatest(dropped_a, dropped_b) <= least(run_end_a, run_end_b)"
    # Hint a sort-merge join: Spark's size estimate ignores the explode, so it might otherwise broadcast all variants.
    variant_matches = (
        variants.toDF("variant", "dropped_a", "run_end_a", "spelling_a")
        .join(
            variants.toDF("variant", "dropped_b", "run_end_b", "spelling_b").hint(
                "merge"
            ),
            "variant",
        )
        .filter(
            f"spelling_a < spelling_b AND ({runs_overlap_sql} OR least(dropped_a, dropped_b) = 0)"
        )
        .groupBy("spelling_a", "spelling_b")
        .agg(*alias_columns(dropped_a=F.min("dropped_a"), dropped_b=F.min("dropped_b")))
    )
    candidate_pairs = variant_matches.union(
        distinct_texts.filter("count > 1").selectExpr("spelling", "spelling", "0", "0")
    )

    left_df = hashed_df.selectExpr("spelling AS spelling_a", "id", "block", "text")
    right_df = hashed_df.selectExpr(
        "spelling AS spelling_b",
        "id AS other_id",
        "block AS other_block",
        "text AS other",
    )
    left_candidates = skew_join(
        left_df, candidate_pairs, ["spelling_a"], "inner", spread_by=["id"]
    )
    return (
        skew_join(
            left_candidates,
            right_df,
            ["spelling_b"],
            "inner",
            spread_by=["id"],
            spread_right_by=["other_id"],
        )
        .filter("block = other_block AND (spelling_a != spelling_b OR id < other_id)")
        .filter(
            f"{_deletion_variant_sql('text', 'dropped_a')} = {_deletion_variant_sql('other', 'dropped_b')}"
        )
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            "block",
            "int(text != other) AS edit_distance",
        )
    )
