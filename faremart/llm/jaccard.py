"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Each document's shingles are sorted by ascending frequency. If a match requires an overlap of ``o``, then the prefixes
that omit the last ``o - m`` shingles share at least ``m``. Candidates come from the standard prefix filter (``m = 1``).
Each document's prefix is then extended as long as the estimated cost of comparing it with its candidates is lower
than the cost of verifying the candidates that the longer prefix would prune.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from faremart.errors import BadParameter
from faremart.llm.components import find_connected_components
from faremart.llm.shingles import build_shingle_sets
from faremart.operators.joins import join_summary, broadcast_if_small
from faremart.sources.scratch import materialize

# In posting lists longer than this, documents are compared with the list's leader before any pairwise comparison.
_CROWDED = 16
# Posting lists are self-joined in tiles of about this many documents per side.
_TILE = 256


class JaccardJoin:
    """Finds pairs of ``docs`` (``doc_id``, ``text``) whose shingle sets have a similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased; shingles are compared by 64-bit hash. A text with fewer
    than ``shingle_words`` words is a single shingle. A text that is null or has no words has an empty set and matches
    nothing. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest text. Other
    columns are ignored.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``representative``, the smallest id with the same set.
    """

    def __init__(self, docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise BadParameter(
                "threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)

        sets, tokens = build_shingle_sets(docs, shingle_words)
        duplicates = sets.filter("size > 0").groupBy("size", "fingerprint")
        duplicates = duplicates.agg(
            F.min("doc_id").alias("original"), count("*").alias("copies")
        ).filter("copies > 1")
        sets = join_summary(sets, duplicates, ["size", "fingerprint"], "left")
        sets = sets.withColumn("representative", coalesce("original", "doc_id"))
        self.members = sets.selectExpr("doc_id", "size AS n_shingles", "representative")

        doc_cliques = sets.filter("doc_id = representative").selectExpr(
            "doc_id", "size", "explode(cliques) AS clique"
        )
        self._profiles = materialize(
            self._with_prefixes(doc_cliques.join(tokens, "clique"))
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives: ``doc_a`` < ``doc_b``, ``overlap`` and ``similarity``.

        A large cluster of near-duplicates yields quadratically many pairs. ``components`` avoids enumerating them.
        """
        postings = self._postings().withColumns(
            {"family": col("doc_id"), "outsider": expr("doc_id != leader")}
        )
        return self._verified(self._candidates(postings))

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Documents in long posting lists are first compared with the list's leader, which clusters near-duplicates in
        linear time. Pairs within such a cluster are already connected and are skipped; all others are verified.
        """
        postings = self._postings()
        leader_pairs = postings.filter(
            f"listed > {_CROWDED} AND doc_id != leader"
        ).select("doc_id", "leader")
        clusters = find_connected_components(self._verified(leader_pairs.distinct()))

        lookup = broadcast_if_small(clusters)
        postings = (
            postings.join(lookup.toDF("doc_id", "family"), "doc_id", "left")
            .join(lookup.toDF("leader", "leading_family"), "leader", "left")
            .withColumn("family", coalesce("family", "doc_id"))
            .withColumn("outsider", expr("family != coalesce(leading_family, leader)"))
        )
        edges = self._verified(self._candidates(postings)).select("doc_a", "doc_b")
        components = find_connected_components(edges.union(clusters)).toDF(
            "representative", "smallest"
        )
        members = self.members.join(
            broadcast_if_small(components), "representative", "left"
        )
        return members.selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, representative) AS component_id"
        )

    def _least_overlap(self, size_a: str, size_b: str) -> str:
        """Return SQL for the minimum overlap that sets of these sizes need to reach the threshold."""
        num, denom = self._threshold.as_integer_ratio()
        return (
            f"(({num} * ({size_a} + {size_b}) + {num + denom - 1}) div {num + denom})"
        )

    def _with_prefixes(self, doc_tokens: DataFrame) -> DataFrame:
        """Compute token ``weights`` and the lowest-cost ``prefix`` for each document that shares enough to match.

        ``suffix`` is the number of shingles after that prefix. ``openers`` holds the tokens of the standard prefix,
        each with ``rest``, the number of shingles from that token onwards.
        """
        num, denom = self._threshold.as_integer_ratio()
        doc_window = Window.partitionBy("doc_id")
        cumulative = doc_window.orderBy("frequency", "token").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prefix_stats = doc_tokens.withColumns(
            {
                "needed": expr(f"({num} * size + {denom - 1}) div {denom}"),
                "tokens": count("*").over(doc_window),
                "length": count("*").over(cumulative),
                "suffix": F.sum("weight").over(doc_window)
                - F.sum("weight").over(cumulative),
                "hits": F.sum(expr("double(frequency - 1) * weight")).over(cumulative),
            }
        )
        candidate_count = F.sum(
            expr("if(suffix + weight >= needed, double(frequency - 1), 0)")
        ).over(doc_window)
        # A prefix ending at this token requires ``needed - suffix`` matches, so its total hits bound the number of
        # candidates that can pass the filter. Verifying each of those scans all tokens.
        cost = "if(needed > suffix, candidates * length + least(candidates, hits / (needed - suffix)) * tokens, NULL)"
        profiles = (
            prefix_stats.withColumn("candidates", candidate_count)
            .filter("candidates > 0")
            .groupBy("doc_id", "size", "needed")
            .agg(
                expr(
                    f"min(struct(coalesce({cost}, double('inf')), suffix)).suffix AS suffix"
                ),
                expr("max(hits) / size AS typicality"),
                expr(
                    "collect_list(struct(token, weight, suffix + weight AS rest)) AS held"
                ),
            )
        )
        return profiles.selectExpr(
            "doc_id",
            "size",
            "suffix",
            "typicality",
            "filter(held, t -> t.rest >= needed) AS openers",
            "map_from_entries(transform(filter(held, t -> t.rest > suffix), t -> (t.token, t.weight))) AS prefix",
            "map_from_arrays(held.token, held.weight) AS weights",
        )

    def _postings(self) -> DataFrame:
        """Build a posting list per prefix ``token``: ``listed`` is its length, ``leader`` its most typical document."""
        postings = self._profiles.selectExpr(
            "doc_id", "size", "typicality", "inline(openers)"
        )
        token_stats = postings.groupBy("token").agg(
            expr("count(*) AS listed"),
            expr("min(size) AS least_size"),
            expr("max_by(doc_id, struct(typicality, doc_id)) AS leader"),
        )
        postings = join_summary(postings, token_stats.filter("listed > 1"), ["token"])
        return postings.filter(f"rest >= {self._least_overlap('size', 'least_size')}")

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs from different clusters that share a token and pass the positional filter.

        At least one document in such a pair is an ``outsider`` (not in the list leader's cluster), so the left side
        of the join is restricted to those rows.
        """
        tile_counts = postings.groupBy("token").agg(
            expr(f"ceil(count_if(outsider) / {_TILE}) AS downs"),
            expr(f"ceil(count(*) / {_TILE}) AS acrosses"),
        )
        postings = join_summary(postings, tile_counts.filter("downs > 0"), ["token"])
        columns = ("token", "doc_id", "size", "rest", "family", "outsider")

        def add_salt(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
            salts = (
                f"pmod(xxhash64(doc_id), {hashed_col}) AS own",
                f"explode(sequence(0, {exploded_col} - 1)) AS each",
            )
            return df.selectExpr(*columns, *salts).toDF(
                *columns, hashed_col, exploded_col
            )

        left = add_salt(postings.filter("outsider"), "downs", "acrosses")
        right = add_salt(postings, "acrosses", "downs")
        return (
            left.alias("a")
            .join(right.alias("b"), ["token", "downs", "acrosses"])
            .filter("a.family != b.family AND (NOT b.outsider OR a.doc_id < b.doc_id)")
            .filter(
                f"least(a.rest, b.rest) >= {self._least_overlap('a.size', 'b.size')}"
            )
            .selectExpr("least(a.doc_id, b.doc_id)", "greatest(a.doc_id, b.doc_id)")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that reach the threshold, pruning by prefix overlap before joining the full sets."""
        min_overlap = self._least_overlap("size_a", "size_b")
        overlaps = self._with_overlap(pairs.toDF("doc_a", "doc_b"), "prefix")
        candidates = overlaps.filter(
            f"overlap >= {min_overlap} - greatest(suffix_a, suffix_b)"
        ).select("doc_a", "doc_b")
        matches = self._with_overlap(candidates, "weights").filter(
            f"overlap >= {min_overlap}"
        )
        return matches.selectExpr(
            "doc_a",
            "doc_b",
            "overlap",
            "overlap / (size_a + size_b - overlap) AS similarity",
        )

    def _with_overlap(self, pairs: DataFrame, tokens: str) -> DataFrame:
        profiles = self._profiles.select("doc_id", "size", "suffix", tokens)
        for side in "ab":
            columns = [f"{name}_{side}" for name in ("doc", "size", "suffix", "tokens")]
            pairs = pairs.join(profiles.toDF(*columns), columns[0])
        shared_weights = "map_values(map_zip_with(tokens_a, tokens_b, (token, a, b) -> if(a = b, a, 0)))"
        return pairs.withColumn(
            "overlap",
            expr(f"aggregate({shared_weights}, 0L, (total, weight) -> total + weight)"),
        )
