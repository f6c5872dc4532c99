"""Invertible fingerprints for recovering the digests of the paragraphs that differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the paragraph digests.
Subtracting two tables cancels any number of shared paragraphs, and peeling decodes the symmetric difference. Tables
are stored as sparse arrays of non-empty cells, so every operation is a column expression and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    raise_error,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from meterline.llm.corpus import map_adjacent_boundaries, array_indices, let

# A table has this many equal-width sections, and each digest is hashed to one cell per section.
NUM_SECTIONS = 3
DEFAULT_WIDTH = 16
GROWTH_FACTOR = 4
MAX_ATTEMPTS = 16

_PREFIX_CHARS = 32
_CONTENT_BITS = 40

_TABLE_TYPE = "array<struct<cell: bigint, count: int, digests: bigint, checks: int>>"
_SIGNED_DIGESTS_TYPE = "array<struct<digest: bigint, sign: int>>"


def paragraph_digests(text: Column) -> Column:
    """Return the 64-bit digests of the distinct paragraphs, where a paragraph is a trimmed, non-blank line.

    The low bits hash the whole paragraph. The high bits hash its prefix and are used to detect revised paragraphs;
    they collide for about one in 16 million pairs of unrelated paragraphs.
    """

    def hash_paragraph(paragraph: Column) -> Column:
        prefix_hash = shiftleft(
            xxhash64(F.left(paragraph, lit(_PREFIX_CHARS))), _CONTENT_BITS
        )
        return prefix_hash.bitwiseOR(
            shiftrightunsigned(xxhash64(paragraph), 64 - _CONTENT_BITS)
        )

    lines = transform(
        split(coalesce(text, lit("")), "\n"),
        lambda line: btrim(line, lit(" \t\x0b\f\r")),
    )
    return array_distinct(transform(array_remove(lines, ""), hash_paragraph))


def _cell_struct(
    cell: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return struct(
        cell.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _cell_index(digest: Column, section: Column, width: Column) -> Column:
    return section * width + pmod(xxhash64(digest, section.cast("long")), width)


def _digest_entries(digest: Column, sign: Column, width: Column) -> Column:
    """Return a digest's cell entries, one per section."""
    indices = (
        _cell_index(digest, lit(section), width) for section in range(NUM_SECTIONS)
    )
    return array(
        *(_cell_struct(index, sign, digest, F.hash(digest)) for index in indices)
    )


def _aggregate_entries(entries: Column) -> Column:
    """Aggregate entries by cell into a table, summing the counts and XORing the digests and checksums."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        xor_sums = (acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks"))
        return _cell_struct(entry["cell"], acc["count"] + entry["count"], *xor_sums)

    def reduce_by_cell(ordered: Column) -> Column:
        def reduce_run(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(ordered, start + 2, stop - start - 1),
                ordered[start],
                merge_entry,
            )

        starts = F.filter(
            array_indices(ordered),
            lambda i: ~ordered[i]["cell"].eqNullSafe(get(ordered, i - 1)["cell"]),
        )
        return map_adjacent_boundaries(array_append(starts, size(ordered)), reduce_run)

    table = let(sort_array(entries.cast(_TABLE_TYPE)), reduce_by_cell)
    return F.filter(
        table,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def build_sketch(digests: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Build the IBLT of a set of digests, with ``width`` cells per section."""
    return _aggregate_entries(
        flatten(
            transform(
                digests, lambda digest: _digest_entries(digest, lit(1), lit(width))
            )
        )
    )


def subtract(left: Column, right: Column) -> Column:
    """Subtract two tables of equal width. Digests only in ``left`` count as 1, and those only in ``right`` as -1."""
    negated = transform(
        right,
        lambda cell: _cell_struct(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _aggregate_entries(concat(left, negated))


def peel(table: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Decode a difference table into ``found`` (digests with their ``sign``) and ``complete`` (all were recovered).

    A cell whose checksum matches its digest is pure: it holds only that digest. Removing the digest from its other
    cells can make those pure in turn.
    """
    width = lit(width)

    def is_pure(cell: Column) -> Column:
        index_matches = (
            _cell_index(cell["digests"], floor(cell["cell"] / width), width)
            == cell["cell"]
        )
        return (
            (F.abs(cell["count"]) == 1)
            & (F.hash(cell["digests"]) == cell["checks"])
            & index_matches
        )

    def build_state(cells: Column, found: Column, stalled: Column) -> Column:
        return struct(
            cells.cast(_TABLE_TYPE).alias("cells"),
            found.cast(_SIGNED_DIGESTS_TYPE).alias("found"),
            stalled.alias("stuck"),
        )

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            negated = flatten(
                transform(
                    decoded,
                    lambda entry: _digest_entries(
                        entry["digest"], -entry["sign"], width
                    ),
                )
            )
            cells = _aggregate_entries(concat(state["cells"], negated))
            return build_state(
                cells, concat(state["found"], decoded), size(decoded) == 0
            )

        decoded = transform(
            F.filter(state["cells"], is_pure),
            lambda cell: struct(cell["digests"], cell["count"]),
        )
        return when(state["stuck"], state).otherwise(
            let(array_distinct(decoded).cast(_SIGNED_DIGESTS_TYPE), remove_digests)
        )

    def finalize(state: Column) -> Column:
        return struct(
            state["found"].alias("found"), (size(state["cells"]) == 0).alias("complete")
        )

    # Each iteration that makes progress empties a cell, so the cell count bounds the number of iterations.
    return let(
        table,
        lambda cells: aggregate(
            cells, build_state(cells, array(), lit(False)), peel_once, finalize
        ),
    )


def reconcile(left: Column, right: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return the symmetric difference of two digest sets as ``found``, and the table ``width`` that decoded it.

    If the tables are too full to peel, retry with the width multiplied by ``GROWTH_FACTOR``.
    """
    widths = array(
        *(
            lit(width * GROWTH_FACTOR**attempt).cast("long")
            for attempt in range(MAX_ATTEMPTS)
        )
    )
    null_result = lit(None).cast(
        f"struct<found: {_SIGNED_DIGESTS_TYPE}, width: bigint>"
    )

    def try_decode(result: Column, table_width: Column) -> Column:
        def result_if_complete(peeled: Column) -> Column:
            return when(
                peeled["complete"],
                struct(peeled["found"].alias("found"), table_width.alias("width")),
            )

        return coalesce(
            result,
            let(
                peel(
                    subtract(
                        build_sketch(left, table_width),
                        build_sketch(right, table_width),
                    ),
                    table_width,
                ),
                result_if_complete,
            ),
        )

    return coalesce(
        aggregate(widths, null_result, try_decode),
        raise_error("no table was wide enough to peel"),
    )


def to_fingerprint(table: Column) -> Column:
    """Serialize a table as semicolon-separated cells, each made of four colon-separated numbers."""
    cells = transform(
        table,
        lambda cell: concat_ws(
            ":", cell["cell"], cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return array_join(cells, ";")


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a stored fingerprint into a table, so :func:`subtract` and :func:`peel` can run without the source text."""
    fields = transform(
        array_remove(split(fingerprint, ";"), ""), lambda cell: split(cell, ":")
    )
    return transform(
        fields, lambda values: _cell_struct(*(values[index] for index in range(4)))
    ).cast(_TABLE_TYPE)


def compare_versions(
    versions: DataFrame,
    old_col: str = "text",
    new_col: str = "new_text",
    output_col: str = "changes",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Compare two text columns by fingerprint and add the result as the struct column ``output_col``.

    The struct has ``old_fingerprint`` and ``new_fingerprint``, the sorted ``removed`` and ``added`` digests,
    ``n_revised`` (the number of prefix hashes in both), the table ``width`` needed to decode them, and ``likeness``
    (the Jaccard similarity of the paragraphs, counting a revised one as half shared). Paragraph order and duplicates
    are ignored. A null, empty or blank text has an empty fingerprint, and two such texts have a ``likeness`` of 1.
    Rows are processed independently, and other columns are passed through.
    """

    def compare_digests(digest_sets: Column) -> Column:
        old_digests = digest_sets[0]
        new_digests = digest_sets[1]

        def summarize_diff(diff: Column) -> Column:
            def filter_by_sign(sign: int) -> Column:
                return sort_array(
                    F.filter(diff["found"], lambda entry: entry["sign"] == sign)[
                        "digest"
                    ]
                )

            prefix_hashes = (
                transform(
                    filter_by_sign(sign),
                    lambda digest: shiftright(digest, _CONTENT_BITS),
                )
                for sign in (1, -1)
            )
            n_revised = size(array_intersect(*prefix_hashes))
            n_total = size(old_digests) + size(new_digests)
            n_changes = size(diff["found"]) - n_revised
            return struct(
                to_fingerprint(build_sketch(old_digests, width)).alias(
                    "old_fingerprint"
                ),
                to_fingerprint(build_sketch(new_digests, width)).alias(
                    "new_fingerprint"
                ),
                filter_by_sign(1).alias("removed"),
                filter_by_sign(-1).alias("added"),
                n_revised.alias("n_revised"),
                diff["width"].alias("width"),
                coalesce(
                    try_divide(n_total - n_changes, n_total + n_changes), lit(1.0)
                ).alias("likeness"),
            )

        return let(reconcile(old_digests, new_digests, width), summarize_diff)

    changes = let(
        array(
            paragraph_digests(versions[old_col]), paragraph_digests(versions[new_col])
        ),
        compare_digests,
    )
    # Wrap the struct in a generator so it is evaluated once, however many of its fields are read downstream.
    return versions.withColumn(output_col, explode(array(changes)))
