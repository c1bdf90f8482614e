import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from newsdwell.llm import katz
from newsdwell.llm.queries import language_model_scores
from tests.llm.made_up import (
    ascii_lower,
    documents,
    collect_sorted_by_place,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def tokens_of(text):
    return ("", *split_words(ascii_lower(text)), "")


class ReferenceKatzModel:
    """Reference implementation of the Katz backoff model using dictionaries and recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for end in range(1, len(tokens)):
                for start in range(max(end - order + 1, 0), end + 1):
                    self.after[tokens[start:end]][tokens[end]] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for history, counts in self.after.items():
            counts_of_counts[len(history)].update(counts.values())
        self.discounts = [
            katz.good_turing_discounts(histogram, 5) for histogram in counts_of_counts
        ]
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def seen(self, history):
        counts = self.after[history]
        discounted_counts = {
            word: count * self.discounts[len(history)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        return {word: count / total for word, count in discounted_counts.items()}

    def backoff(self, history):
        lower_order_mass = (
            sum(self.chance(word, history[1:]) for word in self.seen(history))
            if history
            else 0
        )
        return (1 - sum(self.seen(history).values())) / (1 - lower_order_mass)

    def chance(self, word, history):
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.backoff(history) * (
            self.chance(word, history[1:]) if history else 1
        )

    def score(self, text):
        tokens = tokens_of(text)
        ends = range(1, len(tokens))
        return sum(
            math.log10(
                self.chance(tokens[end], tokens[max(end - self.order + 1, 0) : end])
            )
            for end in ends
        )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_rows = [
        (n, generate_text(80, n) + " Always Together") for n in range(40)
    ] + make_edge_case_documents(4000)
    eval_rows = [
        *train_rows,
        (100, generate_text(200, 100)),
        (101, "always apart never seen"),
        (102, "ALWAYS"),
    ]
    katz.fit(documents(spark, train_rows), order).save(str(tmp_path / "model"))
    model = katz.KatzModel.load(spark, str(tmp_path / "model"))
    actual = collect_sorted_by_place(
        katz.score(documents(spark, eval_rows), model, block_bytes=15_000)
    )

    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    counts = reference.after[()]
    assert model.summary.tokens == counts.total()
    for (doc_id, text), row in zip(eval_rows, actual, strict=True):
        tokens = tokens_of(text)[1:]
        log_count_sum = sum(math.log10(counts[token] + 1) for token in tokens)
        assert (row["doc_id"], row["n_tokens"]) == (doc_id, len(tokens))
        assert row["n_known"] == sum(token in counts for token in tokens)
        assert row["base_score"] == pytest.approx(
            log_count_sum - len(tokens) * math.log10(counts.total() + len(counts) + 1)
        )
        assert row["score"] == pytest.approx(reference.score(text), rel=1e-9)

    for history in [
        ("",),
        ("always",),
        ("ka",),
        ("never",),
        ("always", "together")[-order + 1 :],
    ]:
        assert sum(
            reference.chance(word, history) for word in [*counts, "unknown word"]
        ) == pytest.approx(1, abs=1e-9)


def test_good_turing_discounts_match_known_values():
    # A = 3 * 10 / 100, so d1 = (2 * 30 / 100 - A) / (1 - A) and d2 = (3 * 10 / 60 - A) / (1 - A).
    discounts = katz.good_turing_discounts({1: 100, 2: 30, 3: 10}, 2)
    assert discounts == pytest.approx([1, 3 / 7, 2 / 7, 1])
    assert (1 - discounts[1]) * 100 + (1 - discounts[2]) * 60 == pytest.approx(100)
    assert katz.good_turing_discounts({2: 5}, 2) == [1, 1, 1, 1]


def test_empty_input(spark):
    model = katz.fit(documents(spark, []))
    assert katz.score(documents(spark, []), model).collect() == []
    (row,) = collect_sorted_by_place(
        katz.score(documents(spark, [(1, "two words")]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, samples):
    scores_pdf = language_model_scores(spark, str(samples / "sf0.01")).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores_pdf.doc_id
    ]
    holdout_pdf = scores_pdf[scores_pdf.held_out]
    train_pdf = scores_pdf[~scores_pdf.held_out]
    assert (
        set(scores_pdf.train_tokens)
        == {train_pdf.n_tokens.sum()}
        == {train_pdf.n_known.sum()}
    )
    assert (holdout_pdf.score > holdout_pdf.base_score).mean() > 0.95
