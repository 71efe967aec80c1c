"""A skip-chain conditional random field over sparse nodes, with loopy message passing.

Nodes are the tokens of a text that could be personal data.  Neighbours in the
text share a chain potential, repeats of the same token share a skip potential
however far apart they stand; so a token that is plain in one place decides what its repeats are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Graph:
    features: np.ndarray   # node x feature
    chain: np.ndarray      # edge x 2
    skip: np.ndarray       # edge x 2
    known: np.ndarray      # label of nodes that are certain, else -1


@dataclass
class Field:
    node: np.ndarray       # feature x label
    chain: np.ndarray      # label x label
    skip: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def marginals(field: Field, graph: Graph, steps: int = 12) -> np.ndarray:
    """Label probabilities of each node after loopy message passing."""
    own = graph.features @ field.node
    sure = np.flatnonzero(graph.known >= 0)
    own[sure] = -30.0
    own[sure, graph.known[sure]] = 0.0
    edges = np.concatenate([graph.chain, graph.skip]).reshape(-1, 2)
    if len(edges):
        potential = np.concatenate([np.broadcast_to(field.chain, (len(graph.chain), *field.chain.shape)),
                                    np.broadcast_to(field.skip, (len(graph.skip), *field.skip.shape))])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        message = np.zeros((len(source), own.shape[1]))
        for _ in range(steps):
            total = own.copy()
            np.add.at(total, target, message)
            new = _log_sum((total[source] - message[back])[:, :, None] + potential, 1)
            message = 0.5 * message + 0.5 * (new - _log_sum(new, 1)[:, None])
        np.add.at(own, target, message)
    return np.exp(own - _log_sum(own, 1)[:, None])


def fit(graph: Graph, labels: np.ndarray, n_labels: int, steps: int = 1500, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Potentials that make each node likely given its neighbours.

    In every step a third of the nodes hide their features, so that the potentials
    between nodes learn to stand in for them.
    """
    draw = np.random.default_rng(41)
    field = Field(np.zeros((graph.features.shape[1], n_labels)), np.zeros((n_labels, n_labels)), np.zeros((n_labels, n_labels)))
    field.node[0, 0] = 2.0  # the constant feature: without evidence, a token is not personal data
    if not len(labels):
        return field
    around = []
    for edges in (graph.chain, graph.skip):
        near = np.zeros((len(labels), n_labels))
        if len(edges):
            np.add.at(near, edges[:, 0], np.eye(n_labels)[labels[edges[:, 1]]])
            np.add.at(near, edges[:, 1], np.eye(n_labels)[labels[edges[:, 0]]])
        around.append(near)
    truth = np.eye(n_labels)[labels]
    # Rare kinds count as much as common ones, up to a factor.
    weight = np.minimum(truth.sum(axis=0).max() / np.maximum(truth.sum(axis=0), 1), 20)[labels][:, None]
    for step in range(steps):
        seen = graph.features * (draw.random((len(labels), 1)) > 1 / 3)
        seen[:, 0] = 1
        score = seen @ field.node + around[0] @ field.chain + around[1] @ field.skip
        error = weight * (truth - np.exp(score - _log_sum(score, 1)[:, None])) / weight.sum()
        speed = rate * 8 / (1 + step / 100)
        field.node += speed * (seen.T @ error - decay * field.node)
        for potential, near in ((field.chain, around[0]), (field.skip, around[1])):
            gradient = near.T @ error
            potential += speed * ((gradient + gradient.T) / 2 - decay * potential)
    return field
