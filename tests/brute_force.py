"""Brute-force reference implementations for small inputs."""

import numpy as np


def pairwise_auc(labelled_scores):
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels, scores = map(np.array, zip(*labelled_scores))
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def components_of(edges):
    """Return the connected components as sets of nodes."""
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return components


def isotonic_fit(points):
    """Fit isotonic rates to ordered (trials, successes) pairs using the max-min formula."""
    trials, successes = (np.cumsum([0, *column]) for column in zip(*points))
    return [
        max(
            ((successes[i + 1 :] - successes[j]) / (trials[i + 1 :] - trials[j])).min()
            for j in range(i + 1)
        )
        for i in range(len(points))
    ]


def ridge_logistic(features, labels, penalty):
    """Fit ridge logistic regression on standardised features by Newton's method and return probabilities."""
    nonconstant = features[:, features.std(axis=0) > 0]
    x = np.column_stack(
        [
            np.ones(len(labels)),
            (nonconstant - nonconstant.mean(0)) / nonconstant.std(0, ddof=1),
        ]
    )
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(p) + ridge
        weights -= np.linalg.solve(
            hessian, x.T @ (p - labels) / len(p) + ridge @ weights
        )
    return p


def boosted_trees(features, labels, n_trees, learning_rate, max_depth):
    """Run standard Newton boosting with the L2 penalty and minimum child weight both set to 1.

    Returns the row index sets produced by each tree's splits, and the final probabilities.
    """
    split_masks = [
        column > threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-log_odds))
        g, h = p - labels, p * (1 - p)
        nodes = [np.ones(len(labels), bool)]
        splits = set()
        for _ in range(max_depth):
            children = []
            for node in nodes:
                candidates = [
                    (node,),
                    *((node & ~mask, node & mask) for mask in split_masks),
                ]
                candidates[1:] = [
                    split
                    for split in candidates[1:]
                    if min(h[child].sum() for child in split) >= 1
                ]
                scores = [
                    sum(g[child].sum() ** 2 / (h[child].sum() + 1) for child in split)
                    for split in candidates
                ]
                best_split = candidates[np.argmax(scores)]
                children += best_split
                splits |= {frozenset(np.flatnonzero(child)) for child in best_split}
            nodes = children
        for leaf in nodes:
            log_odds[leaf] -= learning_rate * g[leaf].sum() / (h[leaf].sum() + 1)
        trees.append(splits)
    return trees, 1 / (1 + np.exp(-log_odds))


def parse_csv_records(text):
    """Parse CSV character by character into (start line, record text, has unclosed quote) tuples."""

    def find_line_end(pos):
        return next((i for i in range(pos, len(text)) if text[i] in "\r\n"), len(text))

    def find_closing_quote(pos):
        while (pos := text.find('"', pos)) >= 0 and text[pos : pos + 2] == '""':
            pos += 2
        return (
            pos
            if pos >= 0 and text[pos + 1 : pos + 2] in ("", ",", "\r", "\n")
            else None
        )

    records, pos, line_no = [], 0, 1
    while pos < len(text):
        start, has_unclosed_quote = pos, False
        while pos < len(text) and text[pos] not in "\r\n":
            if text[pos] == '"' and (pos == start or text[pos - 1] == ","):
                has_unclosed_quote = (end := find_closing_quote(pos + 1)) is None
                pos = find_line_end(pos) if has_unclosed_quote else end + 1
            else:
                pos += 1
        record = text[start:pos]
        if record.strip(" \t"):
            records.append((line_no, record, has_unclosed_quote))
        line_no += 1 + record.count("\n") + record.count("\r") - record.count("\r\n")
        pos += 2 if text[pos : pos + 2] == "\r\n" else 1
    return records
