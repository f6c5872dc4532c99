import pytest
import xxhash
from pyspark.sql.functions import col

from meterline.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_versions,
    from_fingerprint,
    peel,
    subtract,
)


def compute_expected_fingerprints(text):
    lines = {line.encode().strip().decode() for line in (text or "").split("\n")} - {""}
    hashes = (
        [xxhash.xxh64_intdigest(part.encode(), 42) for part in (line[:32], line)]
        for line in lines
    )
    return {
        ((prefix_hash << 40 | line_hash >> 24) + 2**63) % 2**64 - 2**63
        for prefix_hash, line_hash in hashes
    }


def make_paragraphs(start, stop):
    return "\n".join(f"Paragraph {number} é🚕" for number in range(start, stop))


def compare_text_pairs(spark, pairs):
    return compare_versions(
        spark.createDataFrame(pairs, "text string, new_text string")
    )


def test_peeling_recovers_exactly_the_differing_paragraphs(spark):
    pairs = [
        (make_paragraphs(0, n), make_paragraphs(shift, n + 2 * shift))
        for n in range(0, 60, 7)
        for shift in range(25)
    ]
    pairs += [(None, None), ("", " \n"), (None, "a"), ("a\nb\na", " b\r\n\na")]
    pairs.append((make_paragraphs(0, 9000), make_paragraphs(4000, 9100)))
    for row in compare_text_pairs(spark, pairs + pairs[:2]).collect():
        old, new, changes = (
            compute_expected_fingerprints(row.text),
            compute_expected_fingerprints(row.new_text),
            row.changes,
        )
        assert (changes.removed, changes.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        revision_weight = (
            len(
                {digest >> 40 for digest in old - new}
                & {digest >> 40 for digest in new - old}
            )
            / 2
        )
        expected_similarity = (
            (len(old & new) + revision_weight) / (len(old | new) - revision_weight)
            if old | new
            else 1
        )
        assert changes.likeness == pytest.approx(expected_similarity)
        assert (changes.old_fingerprint == changes.new_fingerprint) == (old == new)


def test_revised_paragraph_has_half_weight_in_similarity(spark):
    prefix = "A paragraph long enough to be known by its opening"
    changes = (
        compare_text_pairs(
            spark, [(f"Same.\n{prefix}, as it was.", f"Same.\n{prefix}, as it is now.")]
        )
        .first()
        .changes
    )
    assert (
        len(changes.removed),
        len(changes.added),
        changes.n_revised,
        changes.likeness,
    ) == (1, 1, 1, 1.5 / 2.5)


def test_width_scales_with_diff_size_not_document_length(spark):
    pairs = [
        (make_paragraphs(0, 3000), make_paragraphs(1, 3002)),
        (make_paragraphs(0, 300), make_paragraphs(200, 500)),
    ]
    small_change, large_change = (
        row.changes for row in compare_text_pairs(spark, pairs).collect()
    )
    assert (
        small_change.width == DEFAULT_WIDTH and large_change.width == 16 * DEFAULT_WIDTH
    )
    assert len(small_change.old_fingerprint.split(";")) == 3 * DEFAULT_WIDTH


def test_compares_serialized_fingerprints_without_source_text(spark):
    pairs = [
        (make_paragraphs(0, 500), make_paragraphs(1, 500)),
        (make_paragraphs(0, 500), None),
        ("", ""),
    ]
    sketches = (
        from_fingerprint(col(f"changes.{version}_fingerprint"))
        for version in ("old", "new")
    )
    small_diff, large_diff, empty_diff = (
        row[0]
        for row in compare_text_pairs(spark, pairs)
        .select(peel(subtract(*sketches)))
        .collect()
    )
    assert small_diff.complete and small_diff.found == [
        (*compute_expected_fingerprints(make_paragraphs(0, 1)), 1)
    ]
    assert not large_diff.complete and empty_diff.complete and empty_diff.found == []


def test_overwrites_conflicting_column_and_handles_empty_input(spark):
    versions_df = spark.createDataFrame(
        [("a", "a", 1, None)], "text string, new_text string, changes int, width int"
    )
    (row,) = compare_versions(versions_df).collect()
    assert (row.changes.likeness, row.width) == (1, None)
    assert compare_versions(versions_df.limit(0)).collect() == []
