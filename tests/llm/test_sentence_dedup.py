import random
from itertools import groupby

import regex

from fieldgrade.llm.sentence_dedup import SENTENCE_PATTERN, remove_repeated_sentences
from tests.llm.corpora import (
    sort_rows,
    make_documents,
    edge_case_rows,
    collect_results,
    random_text,
    table,
    split_words,
)


def brute_force(texts, window_size, min_words):
    seen = set()
    for doc_id, text in enumerate(texts):
        sentences = regex.findall(SENTENCE_PATTERN.replace(r"\z", r"\Z"), text)
        assert "".join(sentences) == text
        sentence_words, duplicate_indices = [
            tuple(split_words(sentence.lower())) for sentence in sentences
        ], set()
        for start in range(len(sentence_words)):
            for end in range(
                start + 1, min(start + window_size, len(sentence_words)) + 1
            ):
                window = tuple(sentence_words[start:end])
                word_counts = [len(words) for words in sentence_words[start:end]]
                max_subwindow_words = max(sum(word_counts[1:]), sum(word_counts[:-1]))
                if (
                    len(window) == window_size
                    or sum(word_counts) >= min_words > max_subwindow_words
                ):
                    duplicate_indices.update(
                        range(start, end) if window in seen else ()
                    )
                    seen.add(window)
        removed_indices = []
        for is_duplicate, span in groupby(
            range(len(sentence_words)), duplicate_indices.__contains__
        ):
            span = list(span)
            if is_duplicate and sum(len(sentence_words[i]) for i in span) >= min_words:
                removed_indices += span
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        yield doc_id, deduped_text, len(removed_indices), len(text) - len(deduped_text)


def test_sentence_dedup_matches_sequential_brute_force(spark, without_broadcasts):
    rng = random.Random(3)
    sentence_pool = [
        random_text(n, length) for n, length in enumerate([1, 1, 2, 3, 4, 5, 7, 11])
    ]

    def make_sentence():
        body = rng.choice([str.lower, str.upper])(rng.choice(sentence_pool))
        return body + rng.choice([". ", ". ", ".  ", ".\n\n", '?" ', "\n", "。"])

    texts = [
        "".join(make_sentence() for _ in range(rng.randrange(25))) for _ in range(120)
    ]
    result_df = remove_repeated_sentences(
        table(spark, make_documents(texts)[::-1]), min_words=10
    )
    actual = collect_results(
        result_df, "text", "n_sentences_removed", "n_chars_removed"
    )
    assert actual == sort_rows(brute_force(texts, 3, 10))
    assert 20 < sum(row[2] > 0 for row in actual) < 120


def test_duplicate_passage_is_kept_only_in_first_document(spark):
    passage = "".join(f"{random_text(n, 9)}. " for n in range(6))
    texts = [f"Intro {n}. {passage}Yes. No. Maybe {n}." for n in range(3)] + [
        "Yes. No. So."
    ] * 2
    result_df = remove_repeated_sentences(
        table(spark, [*make_documents(texts), (None, passage, None)])
    )
    assert collect_results(result_df, "text") == [
        (0, texts[0]),
        (1, "Intro 1. Maybe 1."),
        (2, "Intro 2. Maybe 2."),
        (3, texts[3]),
        (4, texts[4]),
        (None, ""),
    ]


def test_removes_nothing_from_edge_case_rows_or_empty_table(spark):
    for rows in (edge_case_rows(), []):
        actual = collect_results(remove_repeated_sentences(table(spark, rows)), "text")
        assert actual == sort_rows((doc_id, text or "") for doc_id, text, _ in rows)
