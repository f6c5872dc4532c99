import random
from collections import Counter, defaultdict

from meterline.llm.repeat_groups import maximal_repeats
from meterline.llm.suffix_dedup import RepeatSearch
from tests.llm.support import replace_random_words, create_documents_df, generate_text


def brute_force_maximal_repeats(rows, min_length):
    """Find all occurrences of every maximal repeat by extending each repeated substring one byte at a time."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    repeats = Counter()

    def group_by_substring(occurrences, offset, size):
        groups = defaultdict(list)
        for doc_id, start in occurrences:
            if start + size <= len(texts[doc_id]):
                groups[texts[doc_id][start + offset : start + size]].append(
                    (doc_id, start)
                )
        return list(groups.values())

    all_positions = [
        (doc_id, start) for doc_id, text in texts.items() for start in range(len(text))
    ]
    pending = [
        (occurrences, min_length)
        for occurrences in group_by_substring(all_positions, 0, min_length)
    ]
    while pending:
        occurrences, size = pending.pop()
        if (
            len(
                {
                    texts[doc_id][start - 1 : start] if start else doc_id
                    for doc_id, start in occurrences
                }
            )
            > 1
        ):
            extensions, first_doc_id = (
                group_by_substring(occurrences, size, size + 1),
                min(occurrences)[0],
            )
            pending += [(group, size + 1) for group in extensions]
            if extensions != [occurrences]:
                repeats.update(
                    (
                        texts[doc_id][start : start + size],
                        size,
                        doc_id,
                        start,
                        first_doc_id,
                    )
                    for doc_id, start in occurrences
                )
    return repeats


def collect_maximal_repeats(spark, rows, search=RepeatSearch()):
    return Counter(
        (bytes(row.repeat), *row[1:])
        for row in maximal_repeats(create_documents_df(spark, rows), search).collect()
    )


def test_finds_full_repeats_for_duplicates_passages_and_edge_cases(spark):
    article = generate_text("article", 1000)
    passage = generate_text("passage", 40)
    texts = [
        None,
        "",
        "short",
        "a" * 80,
        "\x00" * 60,
        "é🚕 " * 20,
        article,
        article,
        f"{article} more",
    ]
    texts += [
        replace_random_words(article, 1, 3),
        *[article[: 50 + 512]] * 2,
        f"{passage}!{passage}",
    ]
    texts += [
        f"{generate_text(n, n)} {passage[n:]} {generate_text(-n, 3)}" for n in range(5)
    ]
    rows = [*enumerate(texts), (6, article), *[(99, generate_text("alone", 30))] * 2]
    actual = collect_maximal_repeats(spark, rows)
    assert actual == brute_force_maximal_repeats(rows, 50)
    assert sorted(
        doc_id for repeat, _, doc_id, _, _ in actual if repeat == article.encode()
    ) == [6, 7, 8]


def test_groups_exceeding_task_limit_keep_all_occurrences(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{rng.choice('xyz')}a common opening{''.join(rng.choices('ab', k=12))}")
        for n in range(60)
    ]
    assert collect_maximal_repeats(
        spark, rows, RepeatSearch(length=8, gram=4, segments=10, waves=1)
    ) == brute_force_maximal_repeats(rows, 8)


def test_empty_table_has_no_repeats(spark):
    assert not collect_maximal_repeats(spark, [])
