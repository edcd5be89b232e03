"""A generative label model that combines noisy labeling function votes into probabilistic labels.

Given the true class, each labeling function (LF) fires with a probability that may depend on one
other LF. These dependencies form the tree that maximizes conditional mutual information (Chow and
Liu, 1968), so correlated LFs are not counted as independent evidence. The firing rates and the tree
are fitted by expectation maximization (EM), which only needs the number of texts per vote pattern.
Labeled texts keep their labels and correct the estimate for unlabeled texts with the same votes.
The model is always somewhat misspecified, and unlabeled texts alone would amplify its errors.
"""

import numpy as np

# Prior firing rates on clean and toxic texts, and the strength of that prior as a pseudo-count of
# texts per class.
_PRIOR_RATES = np.array([0.02, 0.3])
_PRIOR_TEXTS = 2.0
# Minimum mutual information, in nats per text, for a dependency at each iteration. Weak ones are
# added late because they would otherwise explain away agreement that is due to the class.
_ADMISSION_SCHEDULE = np.geomspace(0.1, 1e-5, 200)


class LabelModel:
    """A label model fitted to `votes` patterns (one column per LF), their `counts` and `labels`.

    Unknown labels are NaN. For those rows, `probs` gives the initial probability of being toxic.
    """

    def __init__(
        self,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        probs: np.ndarray,
    ):
        # Weaker dependencies don't justify their parameters under the Bayesian information criterion.
        bic_threshold = np.log(counts.sum() + 1) / (counts.sum() + 1)
        is_unlabeled = np.isnan(labels)
        pattern_ids = np.unique(votes, axis=0, return_inverse=True)[1]
        labeled_counts = np.bincount(pattern_ids, counts * ~is_unlabeled)[pattern_ids]
        toxic_counts = np.bincount(pattern_ids, counts * np.nan_to_num(labels))[
            pattern_ids
        ]
        for threshold in np.maximum(_ADMISSION_SCHEDULE, bic_threshold):
            soft_labels = np.where(
                is_unlabeled, (toxic_counts + probs) / (labeled_counts + 1), labels
            )
            self._maximize(votes, counts * np.stack([1 - soft_labels, soft_labels]))
            self.parents = _max_spanning_forest(self.dependence, threshold)
            probs = self.posterior(votes)

    @property
    def rates(self) -> np.ndarray:
        """Firing rate of each LF, with one row per class (clean, then toxic)."""
        return np.einsum("cii->ci", self._pairs[..., 1, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated precision of each LF: the probability that a text is toxic when it fires."""
        joint_probs = self.class_shares[:, None] * self.rates
        return joint_probs[1] / joint_probs.sum(axis=0)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is toxic, for each row of votes."""
        votes = votes.astype(np.intp)
        log_joint = np.repeat(np.log(self.class_shares)[:, None], len(votes), axis=1)
        for lf, parent in enumerate(self.parents):
            log_joint += np.log(
                self._pairs[:, lf, parent, votes[:, lf], votes[:, parent]]
            )
            if parent != lf:
                log_joint -= np.log(
                    self._pairs[:, parent, parent, votes[:, parent], votes[:, parent]]
                )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def _maximize(self, votes: np.ndarray, weights: np.ndarray) -> None:
        """Run the M-step. `_pairs[c, i, j, a, b]` is P(LF i votes a, LF j votes b | class c)."""
        lf_indices = np.arange(votes.shape[1])
        one_hot = np.stack([1.0 - votes, votes], axis=-1)
        prior_marginals = np.stack([1 - _PRIOR_RATES, _PRIOR_RATES], axis=-1)
        prior = np.einsum(
            "ca,cb,ij->cijab",
            prior_marginals,
            prior_marginals,
            np.ones((len(lf_indices),) * 2),
        )
        prior[:, lf_indices, lf_indices] = (prior_marginals[:, :, None] * np.eye(2))[
            :, None
        ]
        pair_counts = np.tensordot(
            weights[..., None, None] * one_hot, one_hot, (1, 0)
        ).swapaxes(2, 3)
        class_counts = weights.sum(axis=1) + _PRIOR_TEXTS
        self.class_shares = class_counts / class_counts.sum()
        self._pairs = (pair_counts + _PRIOR_TEXTS * prior) / class_counts.reshape(
            2, 1, 1, 1, 1
        )

        marginals = np.einsum("ciiaa->cia", self._pairs)
        lift = self._pairs / np.einsum("cia,cjb->cijab", marginals, marginals)
        mutual_info_terms = self._pairs * np.log(
            lift, out=np.zeros_like(lift), where=lift > 0
        )
        self.dependence = np.einsum("c,cijab->ij", self.class_shares, mutual_info_terms)


def _max_spanning_forest(weights: np.ndarray, threshold: float) -> list[int]:
    """Return the parents in a maximum spanning tree with weak edges cut. Roots point to themselves."""
    parents = {0: 0}
    while unvisited := [node for node in range(len(weights)) if node not in parents]:
        weight, node, parent = max(
            (weights[a, b], a, b) for a in unvisited for b in parents
        )
        parents[node] = parent if weight > threshold else node
    return [parents[node] for node in range(len(weights))]
