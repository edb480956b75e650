"""Batch query scoring that computes partial sums shared by several queries only once.

A query's score is a sum over its terms. Shared term sets are mined greedily: the pair of terms or existing sets with
the largest cost saving is merged into a new set, which replaces the pair in every query that contains both. The sets
and queries form a directed acyclic graph (DAG). Each node has an accumulator with one partial score per document,
which is computed once and then added to the accumulators of all nodes that depend on it.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tablemend.llm.batches import concatenated_ranges, sizes_to_offsets

# Adding a full accumulator costs about as much as adding the postings of a term found in this fraction of documents.
ACCUMULATOR_COST = 0.05

# Only this many of a query's most expensive terms are mined for pairs. The remaining terms are added directly.
MAX_MINED_TERMS = 32


def mine_shared_sets(
    queries: Sequence[Collection[int]], term_costs: np.ndarray
) -> list[set[int]]:
    """Return the operands of each DAG node, with the shared sets first and the queries last.

    ``term_costs`` is the fraction of documents that contain each term. An operand is either a term ID or
    ``len(term_costs)`` plus the index of an earlier shared set.
    """
    term_counts = Counter(term for query in queries for term in query)
    mergeable = []
    queries_by_operand = defaultdict(set)
    for query_id, query in enumerate(queries):
        shared_terms = sorted(
            (term for term in query if term_counts[term] > 1),
            key=lambda term: (-term_costs[term], term),
        )
        mergeable.append(set(shared_terms[:MAX_MINED_TERMS]))
        for term in mergeable[-1]:
            queries_by_operand[term].add(query_id)
    direct_terms = [
        set(query) - operands for query, operands in zip(queries, mergeable)
    ]
    operand_costs = defaultdict(
        lambda: ACCUMULATOR_COST,
        {term: float(term_costs[term]) for term in queries_by_operand},
    )

    def score_pair(left: int, right: int) -> tuple[float, int, int]:
        """Return the heap entry (cost delta, left, right). The delta is negative if the pair is worth merging."""
        count = len(queries_by_operand[left] & queries_by_operand[right])
        return (
            (count + 1) * ACCUMULATOR_COST
            - (count - 1) * (operand_costs[left] + operand_costs[right]),
            left,
            right,
        )

    pair_counts = Counter(
        pair for operands in mergeable for pair in combinations(sorted(operands), 2)
    )
    heap = sorted(score_pair(*pair) for pair, count in pair_counts.items() if count > 1)
    shared_sets = []
    while heap and heap[0][0] < 0:
        best = heapq.heappop(heap)
        _, left, right = rescored = score_pair(*best[1:])
        if rescored != best:
            heapq.heappush(heap, rescored)
            continue
        set_id, query_ids = (
            len(term_costs) + len(shared_sets),
            queries_by_operand[left] & queries_by_operand[right],
        )
        shared_sets.append({left, right})
        queries_by_operand.update(
            {
                left: queries_by_operand[left] - query_ids,
                right: queries_by_operand[right] - query_ids,
                set_id: query_ids,
            }
        )
        for query_id in query_ids:
            mergeable[query_id] -= {left, right}
        for neighbour in set().union(*(mergeable[query_id] for query_id in query_ids)):
            heapq.heappush(heap, score_pair(neighbour, set_id))
        for query_id in query_ids:
            mergeable[query_id].add(set_id)
    return shared_sets + [
        terms | operands for terms, operands in zip(direct_terms, mergeable)
    ]


@dataclass(frozen=True)
class SharingGraph:
    """A DAG of shared term sets and queries. ``nodes`` is the node count; the last ``queries`` nodes are the queries.

    ``term_offsets`` and ``term_targets`` map each term, in CSR layout, to the nodes that consume its postings directly.
    ``edges`` holds (node, shared set) dependencies in topological order, so every set is complete before it is used.
    """

    queries: int
    nodes: int
    term_offsets: np.ndarray
    term_targets: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(
        cls, queries: Sequence[Collection[int]], term_costs: np.ndarray
    ) -> "SharingGraph":
        nodes = mine_shared_sets(queries, term_costs)
        pairs = [
            (node, operand)
            for node, operands in enumerate(nodes)
            for operand in operands
        ]
        node_ids, operand_ids = np.array(pairs, np.int64).reshape(-1, 2).T
        is_term = operand_ids < len(term_costs)
        offsets = sizes_to_offsets(
            np.bincount(operand_ids[is_term], minlength=len(term_costs))
        )
        targets = node_ids[is_term][np.argsort(operand_ids[is_term], kind="stable")]
        edges = np.stack(
            [node_ids[~is_term], operand_ids[~is_term] - len(term_costs)], axis=1
        )
        return cls(len(queries), len(nodes), offsets, targets, edges)

    def scores(
        self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Compute the (query, document) score matrix from (term, document, impact) postings of ``n_docs`` documents."""
        accumulators = np.zeros((self.nodes, n_docs), np.int64)
        fan_out = self.term_offsets[terms + 1] - self.term_offsets[terms]
        targets = self.term_targets[
            concatenated_ranges(self.term_offsets[terms], fan_out)
        ]
        np.add.at(
            accumulators.ravel(),
            targets * n_docs + np.repeat(documents, fan_out),
            np.repeat(impacts, fan_out),
        )
        for node, shared_node in self.edges.tolist():
            accumulators[node] += accumulators[shared_node]
        return accumulators[self.nodes - self.queries :]
