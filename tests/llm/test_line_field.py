"""The field that labels lines, against likelihoods that are added up over all labellings."""

import itertools

import numpy as np

from starmart.llm.line_labels import N_TRAITS, LineField, fit_field, spliced_runs


def _likelihood(field, runs):
    """Mean log-likelihood per line, less the penalty on large weights."""
    total = 0.0
    for traits, labels in runs:
        scores = traits @ field.weights

        def worth(y):
            return scores @ y + sum(field.transitions[a, b] for a, b in itertools.pairwise(y))

        every = [worth(np.array(y)) for y in itertools.product((0, 1), repeat=len(labels))]
        total += worth(labels) - np.logaddexp.reduce(every)
    size = (field.weights ** 2).sum() + (field.transitions ** 2).sum()
    return total / sum(len(labels) for _, labels in runs) - 0.5e-4 * size


def test_the_fitted_field_has_the_greatest_likelihood():
    draw = np.random.default_rng(3)
    runs = []
    for length in (1, 2, 3, 5, 6, 6, 4, 1, 5, 6):
        labels = draw.integers(0, 2, length)
        traits = np.zeros((length, N_TRAITS))
        traits[:, 0], traits[:, 1] = 1, labels + draw.normal(size=length)
        runs.append((traits, labels))
    field = fit_field(runs, 1500)
    best = _likelihood(field, runs)
    for part in ("weights", "transitions"):
        for place in np.ndindex(getattr(field, part).shape):
            for step in (-0.1, 0.1):
                moved = {name: getattr(field, name).copy() for name in ("weights", "transitions")}
                moved[part][place] += step
                assert _likelihood(LineField(**moved), runs) < best + 1e-6, (part, place, step)


def test_passages_of_the_other_label_are_found():
    draw = np.random.default_rng(4)

    def text(label, lines):
        traits = np.zeros((lines, N_TRAITS), np.float32)
        traits[:, 0], traits[:, 1] = 1, (1 - label) * 2 + draw.normal(size=lines) * 0.2
        return label, traits

    texts = [text(int(k % 5 > 0), int(draw.integers(1, 12))) for k in range(200)]
    runs = spliced_runs(texts)
    assert any(0 < labels.mean() < 1 for _, labels in runs)
    for traits, labels in runs:
        assert np.array_equal(labels, (traits[:, 1] < 1).astype(int))
    field = fit_field(runs)
    for traits, labels in spliced_runs(texts, seed=1)[200:]:
        assert field.decode((traits @ field.weights).tolist()) == labels.tolist()


def test_texts_without_lines_or_of_one_label_are_no_trouble():
    empty = (1, np.zeros((0, N_TRAITS), np.float32))
    assert spliced_runs([]) == [] == spliced_runs([empty])
    one_label = spliced_runs([(1, np.ones((3, N_TRAITS), np.float32)), empty])
    assert [labels.tolist() for _, labels in one_label] == [[1, 1, 1]]
    assert fit_field(one_label).decode([1.0]) == [1]
