"""Detect credentials, including multi-part credentials whose parts look harmless in isolation.

A username, short password or hostname is not a finding on its own. These weak candidates are reported only when a
complementary part appears nearby in the same scope: an identifier or endpoint requires a secret, and a secret
requires an identifier or endpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from meterline.llm.corpus import (
    KEY,
    to_keyed_rows,
    let,
    restore_columns,
    stored,
    join_findings,
)
from meterline.sources.scratch import delete_materialized

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of credential part.

    The reported span is capture group ``group``, which must end the match. Spans below ``min_length`` are ignored.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        2,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key)_?s?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]+)",
        group=1,
        weak=True,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)p(?:ass(?:word|wd|phrase)?|wd){_ASSIGNMENT_PATTERN}([^\s"';,]+)""",
        1,
        weak=True,
    ),
    Detector("url_password", SECRET, r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, weak=True),
    Detector(
        "base64", SECRET, r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}", weak=True
    ),
    Detector(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]+@)?([A-Za-z0-9.-]+(?::[0-9]+)?)",
        1,
        weak=True,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([A-Za-z0-9.-]++(?::[0-9]+)?)(?!://)",
        group=1,
        weak=True,
    ),
)

# A blank line, a [section] heading or a --- divider starts a new scope.
_SCOPE_BREAK = Detector(
    "break", "break", r"\n[\x20\t\r]*(?:\[[^\]\n]+\]|---)?[\x20\t\r]*(?=\n)"
)


def _relative_match_spans(text: Column, detector_id: int, detector: Detector) -> Column:
    """Return each match's ``width``, span ``length`` and ``step`` (its end relative to the previous match's end)."""
    pattern = lit(detector.pattern)

    def measure_match(gap: Column, match: Column) -> Column:
        return struct(
            (length(gap) + length(match)).alias("step"), length(match).alias("width")
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern, -1), 1, size(matches))
        steps = zip_with(gaps, matches, measure_match)
        values = (
            regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else matches
        )

        def to_span_struct(step: Column, value: Column) -> Column:
            sizes = (step[name].alias(name) for name in ("step", "width"))
            return struct(
                lit(detector_id).alias("detector"),
                *sizes,
                length(value).alias("length"),
            )

        return when(
            size(matches) > 0, zip_with(steps, values, to_span_struct)
        ).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), build_spans)


def _find_candidates(rows: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate, with its detector's fields, ``start``, ``end`` and ``scope`` index."""
    text, break_id = col("text"), len(detectors)
    candidates = concat(
        *(
            _relative_match_spans(text, i, detector)
            for i, detector in enumerate(detectors)
        )
    )
    with_breaks = let(
        candidates,
        lambda spans: when(
            size(spans) > 0,
            concat(spans, _relative_match_spans(text, break_id, _SCOPE_BREAK)),
        ),
    )
    matches = rows.select(*KEY, posexplode(with_breaks).alias("order", "match")).select(
        *KEY, "order", "match.*"
    )

    doc_window = Window.partitionBy(*KEY)
    end = F.sum("step").over(Window.partitionBy(*KEY, "detector").orderBy("order"))
    located = (
        matches.distinct()
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    scoped = located.withColumn(
        "scope", count_if(col("detector") == break_id).over(doc_window.orderBy("start"))
    )

    def get_detector_field(name: str) -> Column:
        return get(
            lit([getattr(detector, name) for detector in detectors]), col("detector")
        ).alias(name)

    valid_matches = scoped.filter(col("length") >= get_detector_field("min_length"))
    position_cols = [
        "scope",
        "start",
        "end",
        (col("end") - col("width")).alias("match_start"),
    ]
    return valid_matches.select(
        *KEY,
        *position_cols,
        "detector",
        *map(get_detector_field, ("kind", "role", "weak")),
    )


def _match_complementary_parts(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates within ``reach`` characters of a non-overlapping complementary candidate.

    Uses a binned range join with a bin size of ``reach``, so each candidate is compared only with nearby candidates,
    regardless of how many the scope contains.
    """

    def explode_bins(margin: int) -> Column:
        bounds = (
            floor((col("start") - margin) / reach),
            floor((col("end") + margin) / reach),
        )
        return explode(sequence(*bounds)).alias("bin")

    weak = candidates.filter("weak").select("*", explode_bins(reach))
    others = candidates.select(
        *KEY, "scope", explode_bins(0), struct("start", "end", "role").alias("other")
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    return (
        weak.join(others, [*KEY, "scope", "bin"])
        .filter(complementary & gap.between(0, reach))
        .select(*candidates.columns)
    )


def _detect_secrets(
    rows: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    candidates = stored(_find_candidates(rows, detectors))
    strong = candidates.filter("not weak")
    paired = (
        _match_complementary_parts(candidates, reach)
        .distinct()
        .join(strong, [*KEY, "start", "end"], "left_anti")
    )
    span = struct("start", "detector", "end", "kind", "role", "weak", "match_start")
    spans = transform(
        sort_array(collect_list(span)), lambda finding: finding.dropFields("detector")
    )
    findings = stored(
        strong.unionByName(paired).groupBy(*KEY).agg(spans.alias("secrets"))
    )
    delete_materialized(candidates)
    return findings


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 256
) -> DataFrame:
    """Add a ``secrets`` column of detected spans to every row, sorted by ``start`` and then by detector order.

    Each span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``, ``role`` and ``weak``.
    Matches of each kind are leftmost and non-overlapping. Strong matches are always reported. A weak match requires a
    complementary part within ``reach`` characters, and is dropped if a strong match has the same span. Null or empty
    texts have no spans. Other columns are preserved, and duplicate rows get identical results.

    A span covers only the value. ``match_start`` is the start of the full match, such as an assignment's variable name.
    """
    rows = to_keyed_rows(docs)
    joined = join_findings(rows, _detect_secrets(rows, detectors, reach), "left")
    return restore_columns(joined, docs, secrets=coalesce("secrets", array()))
