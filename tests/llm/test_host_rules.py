"""Test that rule counts match plain Python and that rejecting a host requires enough evidence."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from signalmill.llm.host_rules import (
    MAX_PRIOR_DOCS,
    BetaPrior,
    fit_prior,
    evaluate_documents,
)
from signalmill.llm.queries import quality_by_host
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    get_executed_plan,
    random_text,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples


def counts_of(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def make_host_counts(*counts):
    rows = [
        {"n_failed": int(n_failed), "n_docs": int(n_docs)}
        for n_failed, n_docs in counts
    ]
    return create_df(rows, "n_failed int, n_docs int")


def test_rule_counts_match_python_reference(spark, tmp_path):
    rng, parts = Random(1), ["a", "b", "A", "#", "😀|", " ", " ", "\n", "\r", "\u00a0"]
    vocab = [f"w{n}" for n in range(60)]
    texts = [
        *("".join(rng.choices(parts, k=length)) for length in range(0, 600, 3)),
        *(
            " ".join(vocab[:n] + vocab[:n_repeated])
            for n, n_repeated in [(45, 15), (44, 15), (49, 0)]
        ),
        *(
            "a a a",
            "a a a a",
            "ab c d a bc d",
            random_text(rng, 60_000),
            *EDGE_CASE_TEXTS,
        ),
    ]
    documents_from_texts(texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = quality_by_host(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:7] for row in actual] == list(map(counts_of, texts))
    assert all(row.kept != row.base_failed for row in actual if not row.n_symbols)


def test_fit_prior_recovers_beta_parameters():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 4000)
    prior = fit_prior(
        make_host_counts(*zip(rng.binomial(sizes, rng.beta(2, 8, 4000)), sizes))
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "counts", [[(5, 10)], [(0, 1), (1, 1)], [(49, 100), (51, 100)]]
)
def test_fit_prior_uses_max_strength_for_indistinguishable_hosts(counts):
    assert fit_prior(make_host_counts(*counts)) == BetaPrior(0.5, MAX_PRIOR_DOCS)


def test_rejects_entire_low_quality_host_only_with_enough_evidence():
    good_text = random_text(Random(2), 80)
    counts_by_host = {f"fine{n}": (18, 2) for n in range(10)}
    counts_by_host |= {"farm": (5, 35), "new": (1, 2), None: (1, 30)}
    rows = [
        (None, text, host)
        for host, (n_good, n_bad) in counts_by_host.items()
        for text in [good_text] * n_good + ["too short"] * n_bad
    ]
    rows.append((1, good_text.replace(" ", " ### "), "fine0"))
    result_df = evaluate_documents(
        with_conflicting_columns(
            documents_from_rows(rows), "host", "failed", "n_words", "kept"
        )
    )

    kept_counts = Counter(
        host for (host,) in to_sorted_tuples(result_df.filter("kept"), "host")
    )
    assert kept_counts == {
        host: n for host, (n, _) in counts_by_host.items() if host != "farm"
    }
    assert result_df.count() == len(rows) and not re.search(
        "Python|Arrow", get_executed_plan(result_df)
    )


def test_evaluate_documents_handles_empty_input():
    assert evaluate_documents(documents_from_texts([])).isEmpty()
