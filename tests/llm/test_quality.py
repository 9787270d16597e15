import re
from collections import Counter, defaultdict

from envpromote.llm.quality import (
    METRIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
    evaluate_quality,
)
from envpromote.llm.queries import quality_verdicts
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    check_and_collect_texts,
    split_words,
)

COLUMNS = ("doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_removed_words")


def normalise_line(line: str) -> str:
    return re.sub("[0-9]+", "0", " ".join(split_words(line.lower())))


def compute_expected(
    rows: list[tuple], thresholds: QualityThresholds = QualityThresholds()
) -> Counter:
    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text or "")
        for line in (text or "").split("\n"):
            texts_by_line[host, normalise_line(line)].add(text)
    result = Counter()
    for doc_id, text, host in rows:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated = {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        max_docs = min(
            thresholds.max_line_share * len(texts_by_host[host]),
            thresholds.max_line_documents,
        )
        max_docs = max(max_docs, thresholds.min_line_documents - 1)
        n_removed = sum(
            len(split_words(x))
            for x in lines
            if len(texts_by_line[host, normalise_line(x)]) > max_docs
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated),
        )
        result[
            doc_id,
            *metrics,
            failed,
            not failed and 2 * n_removed <= len(words),
            n_removed,
        ] += 1
    return result


def site() -> list[tuple]:
    notice = generate_text("notice", 60)
    return [
        *(
            (n, f"Page {n}  OF\tthe site\n{generate_text(n, 80)}\n\n{notice}", "a")
            for n in range(6)
        ),
        (6, f"{notice}\n{generate_text(6, 59)}", "a"),
        (7, f"{notice}\n{generate_text(7, 60)}", "a"),
        (8, f"{notice}\n{generate_text(8, 10)}", "b"),
        *((n, generate_text("copy", 60), "a") for n in range(10, 20)),
        (20, "a <b> c\n" * 30, "a"),
        (21, generate_text(21, 49), "a"),
    ]


def test_quality_results_match_brute_force(spark, either_size):
    rows = site() + make_edge_case_rows()
    assert to_multiset(
        evaluate_quality(documents(spark, rows)), *COLUMNS
    ) == compute_expected(rows)


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    docs = documents(spark, site() + make_edge_case_rows())
    retained = check_and_collect_texts(apply_quality_rules(docs), docs)
    texts = dict(retained.keys())
    assert texts[0] == generate_text(0, 80) + "\n"
    assert texts[7] == generate_text(7, 60)
    assert texts[8] == site()[8][1], "another host does not share the notice"
    assert texts[15] == generate_text("copy", 60), "copies are left to deduplication"
    assert not {6, 20, 21, 9001, 9002, 9003} & texts.keys()
    assert (
        retained[9005, generate_text("twice", 70)] == 2
        and retained[None, generate_text("no id", 70)] == 1
    )


def test_absolute_threshold_removes_lines_below_share_threshold(spark):
    docs = documents(spark, site())
    for max_docs, removed_lines in ((8, ()), (7, (3,))):
        thresholds = QualityThresholds(max_line_share=0.9, max_line_documents=max_docs)
        result_df = evaluate_quality(docs, limits=thresholds).filter("doc_id = 0")
        assert to_multiset(result_df, "removed_lines") == {(removed_lines,): 1}


def test_empty_input(spark):
    docs = documents(spark, [])
    assert not check_and_collect_texts(apply_quality_rules(docs), docs)


def test_sample_corpus(spark, sample_dir, sample_rows):
    assert to_multiset(
        quality_verdicts(spark, sample_dir), *COLUMNS
    ) == compute_expected(sample_rows)
