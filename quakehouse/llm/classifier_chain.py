"""A classifier chain of sparse logistic models (Read et al., 2011), fitted on an in-memory sample.

Each link predicts one category from binary word features and the probabilities of the previous
links. It is trained on their out-of-fold predictions, whose errors match those on unseen texts.
"""

from dataclasses import dataclass

import numpy as np

_MIN_LIKELIHOOD_RATIO = 10.0
_TOLERANCE = 1e-4
_STEP_TOLERANCE = 1e-10

# Prior standard deviations for word weights (scaled by squared log odds) and for all other weights.
_WORD_SPREAD, _FREE_SPREAD = 0.2, 10.0


@dataclass(frozen=True)
class Presence:
    """A sparse binary ``n_texts`` by ``n_words`` matrix, stored as distinct (text, word) pairs."""

    texts: np.ndarray
    words: np.ndarray
    n_texts: int
    n_words: int

    def only(self, word_ids: np.ndarray) -> "Presence":
        """Select the columns for ``word_ids``, reindexed in the given order."""
        word_to_column = np.full(self.n_words, -1)
        word_to_column[word_ids] = np.arange(len(word_ids))
        columns = word_to_column[self.words]
        return Presence(
            self.texts[columns >= 0], columns[columns >= 0], self.n_texts, len(word_ids)
        )

    def has_any(self, word_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that contain any of ``word_ids``."""
        return np.bincount(self.only(word_ids).texts, minlength=self.n_texts) > 0

    def word_counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency in the texts selected by ``text_mask``."""
        return np.bincount(self.words[text_mask[self.texts]], minlength=self.n_words)


@dataclass(frozen=True)
class Link:
    """A logistic model with weights for its ``words``, the previous links and an intercept."""

    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        presence: Presence,
        previous_probs: np.ndarray,
        labels: np.ndarray,
        train_mask,
    ) -> "Link":
        """Fit on the labelled texts selected by ``train_mask``."""
        train_mask = train_mask & ~np.isnan(labels)
        words, log_odds = _select_predictive_words(
            presence, train_mask & (labels == 1), train_mask & (labels == 0)
        )
        # As in Wang and Manning (2012), more discriminative words get weaker regularisation.
        prior_stds = np.append(
            _WORD_SPREAD * log_odds**2, [_FREE_SPREAD] * (previous_probs.shape[1] + 1)
        )
        inputs = _build_inputs(presence, words, previous_probs).with_blank_row(
            train_mask
        )
        # The blank row is labelled negative, so a category without examples gets a low intercept.
        return cls(
            words,
            _fit_logistic_regression(
                inputs, np.append(labels[train_mask], 0.0), prior_stds**-2.0
            ),
        )

    def predict(self, presence: Presence, previous_probs: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each text."""
        return _sigmoid(
            _build_inputs(presence, self.words, previous_probs).times(self.weights)
        )


def fit_chain(
    presence: Presence, labels: np.ndarray, folds: np.ndarray
) -> tuple[list[Link], np.ndarray]:
    """Return a fitted link per ``labels`` column (NaN if unknown) and out-of-fold probabilities."""
    links, oof_probs = [], np.zeros(labels.shape)
    for category, category_labels in enumerate(labels.T):
        previous_probs = oof_probs[:, :category]
        for fold in np.unique(folds):
            link = Link.fit(presence, previous_probs, category_labels, folds != fold)
            oof_probs[folds == fold, category] = link.predict(presence, previous_probs)[
                folds == fold
            ]
        links.append(
            Link.fit(
                presence, previous_probs, category_labels, np.ones(len(folds), bool)
            )
        )
    return links, oof_probs


def predict_chain(links: list[Link], presence: Presence) -> np.ndarray:
    """Return predicted probabilities with one row per text and one column per category."""
    probabilities = np.zeros((presence.n_texts, len(links)))
    for category, link in enumerate(links):
        probabilities[:, category] = link.predict(presence, probabilities[:, :category])
    return probabilities


@dataclass(frozen=True)
class _Inputs:
    """A design matrix with a row per text: sparse word columns, then dense ones, intercept last."""

    sparse: Presence
    dense: np.ndarray

    def with_blank_row(self, text_mask: np.ndarray) -> "_Inputs":
        """Select the rows in ``text_mask`` and append an intercept-only row."""
        dense = np.vstack((self.dense[text_mask], np.eye(self.dense.shape[1])[-1]))
        pair_mask = text_mask[self.sparse.texts]
        texts = (np.cumsum(text_mask) - 1)[self.sparse.texts[pair_mask]]
        words = self.sparse.words[pair_mask]
        return _Inputs(Presence(texts, words, len(dense), self.sparse.n_words), dense)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        word_scores = np.bincount(
            self.sparse.texts, weights[self.sparse.words], len(self.dense)
        )
        return word_scores + self.dense @ weights[self.sparse.n_words :]

    def column_sums(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the weighted sum of each column's values raised to ``power``."""
        word_sums = np.bincount(
            self.sparse.words, weights[self.sparse.texts], self.sparse.n_words
        )
        return np.append(word_sums, weights @ self.dense**power)


def _build_inputs(
    presence: Presence, words: np.ndarray, previous_probs: np.ndarray
) -> _Inputs:
    return _Inputs(
        presence.only(words),
        np.column_stack((previous_probs, np.ones(presence.n_texts))),
    )


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def _select_predictive_words(
    presence: Presence, positive_mask: np.ndarray, negative_mask: np.ndarray
) -> tuple:
    """Return the positive-class words that pass a likelihood-ratio test, and their log odds."""
    n_positive = positive_mask.sum()
    n_negative = negative_mask.sum()
    pos_counts = presence.word_counts(positive_mask)
    neg_counts = presence.word_counts(negative_mask)
    words = np.flatnonzero(
        (pos_counts > 1) & (pos_counts * n_negative > neg_counts * n_positive)
    )
    pos_counts = pos_counts[words]
    neg_counts = neg_counts[words]

    def log_likelihood(pos, neg):
        total = np.maximum(pos + neg, 1)
        return pos * np.log(np.maximum(pos, 1) / total) + neg * np.log(
            np.maximum(neg, 1) / total
        )

    split_ll = log_likelihood(pos_counts, neg_counts) + log_likelihood(
        n_positive - pos_counts, n_negative - neg_counts
    )
    g_statistic = 2 * (split_ll - log_likelihood(n_positive, n_negative))
    selected = np.flatnonzero(g_statistic >= _MIN_LIKELIHOOD_RATIO)
    # Smooth with one pseudocount, split between the classes in proportion to their sizes.
    pos_rate = n_positive / max(n_positive + n_negative, 1)
    odds = (
        (pos_counts[selected] + pos_rate)
        * n_negative
        / ((neg_counts[selected] + 1 - pos_rate) * n_positive)
    )
    return words[selected], np.log(odds)


def _fit_logistic_regression(
    inputs: _Inputs, labels: np.ndarray, l2_penalty: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        scores = inputs.times(weights)
        return (
            np.logaddexp(0, scores).sum()
            - labels @ scores
            + l2_penalty @ weights**2 / 2
        )

    weights = np.zeros(len(l2_penalty))
    previous_loss = np.inf
    current_loss = loss(weights)
    while previous_loss - current_loss > _TOLERANCE * current_loss:
        probabilities = _sigmoid(inputs.times(weights))
        gradient = inputs.column_sums(probabilities - labels) + l2_penalty * weights
        step = _newton_step(
            inputs, probabilities * (1 - probabilities), l2_penalty, gradient
        )
        while (new_loss := loss(weights - step)) > current_loss:
            step /= 2
        weights, previous_loss, current_loss = weights - step, current_loss, new_loss
    return weights


def _newton_step(
    inputs: _Inputs, variances: np.ndarray, l2_penalty: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the step by preconditioned conjugate gradients, without forming the Hessian."""
    diagonal = inputs.column_sums(variances, power=2) + l2_penalty
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / diagonal
    initial_error = error = residual @ direction
    while error > _STEP_TOLERANCE * initial_error:
        hessian_product = (
            inputs.column_sums(variances * inputs.times(direction))
            + l2_penalty * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return step
