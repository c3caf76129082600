"""Shared SQL fragments of the reference queries (DuckDB dialect).

The reference queries restate each query's definition in plain SQL over
views named after the input tables; tests run them in DuckDB and compare.
"""

USABLE_RATINGS = """
usable AS (
    SELECT seq, user_id, movie_id, score, ts FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL
      AND NOT isnan(score) AND score >= 0 AND score <= 5
    QUALIFY row_number() OVER (PARTITION BY seq) = 1),
catalog AS (SELECT DISTINCT movie_id FROM movie_info WHERE movie_id IS NOT NULL)"""

LATEST_WITH_TIES = """
latest AS (
    SELECT * FROM (SELECT *, max(ts) OVER (PARTITION BY user_id, movie_id) AS newest FROM usable)
    WHERE ts = newest),
averages AS (
    SELECT c.movie_id,
           CAST(CASE WHEN s.n > 0 THEN (CAST(round(200 * s.total) AS BIGINT) + s.n) // (2 * s.n) ELSE 0 END
                / 100.0 AS DECIMAL(10, 2)) AS avg_score
    FROM catalog c
    LEFT JOIN (SELECT movie_id, sum(score) AS total, count(*) AS n FROM latest GROUP BY movie_id) s
      USING (movie_id))"""

WEIGHT = ("CASE behavior WHEN 'click' THEN 1.0 WHEN 'search' THEN 2.0 WHEN 'like' THEN 2.0 "
          "WHEN 'unlike' THEN -2.0 ELSE 0.0 END")

PREFERENCES = f"""
latest_pair AS (
    SELECT user_id, movie_id, score FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, seq DESC) = 1),
weights AS (
    SELECT user_id, movie_id, sum(w) AS bonus
    FROM (SELECT DISTINCT user_id, movie_id, {WEIGHT} AS w FROM behaviors) GROUP BY user_id, movie_id),
prefs AS (
    SELECT coalesce(l.user_id, w.user_id) AS user_id, coalesce(l.movie_id, w.movie_id) AS movie_id,
           coalesce(l.score, 0.0) + coalesce(w.bonus, 0.0) AS preference
    FROM latest_pair l FULL OUTER JOIN weights w
      ON l.user_id = w.user_id AND l.movie_id = w.movie_id)"""

COSINE_EDGES = """
vec AS (
    SELECT movie_id, CAST(features AS DOUBLE[]) AS f,
           sqrt(list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[]))) AS nrm
    FROM movie_factors),
nonzero AS (SELECT * FROM vec WHERE nrm > 0 AND NOT isnan(nrm)),
edges AS (
    SELECT a.movie_id, b.movie_id AS other_id, list_dot_product(a.f, b.f) / (a.nrm * b.nrm) AS sim
    FROM nonzero a JOIN nonzero b ON a.movie_id <> b.movie_id
    WHERE list_dot_product(a.f, b.f) / (a.nrm * b.nrm) > 0.3)"""

STORED_EDGES = r"""
lists AS (
    SELECT movie_id, list_filter(string_split(trim(movie_matrix), ' '), lambda x: x <> '') AS toks
    FROM (SELECT DISTINCT movie_id, movie_matrix FROM movie_sim_matrix)),
tokens AS (SELECT movie_id, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos FROM lists),
parsed AS (
    SELECT movie_id, pos, token,
           CASE WHEN regexp_full_match(token, '-?[0-9]+[:,]-?[0-9]+(\.[0-9]+)?')
                 AND try_cast(regexp_extract(token, '^(-?[0-9]+)', 1) AS BIGINT) IS NOT NULL
                 AND isfinite(try_cast(regexp_extract(token, '[:,](.*)$', 1) AS DOUBLE))
                THEN true ELSE false END AS valid,
           try_cast(regexp_extract(token, '^(-?[0-9]+)', 1) AS BIGINT) AS other_id,
           try_cast(regexp_extract(token, '[:,](.*)$', 1) AS DOUBLE) AS sim
    FROM tokens),
kept AS (
    SELECT movie_id, pos, other_id, sim FROM parsed WHERE valid
    QUALIFY row_number() OVER (PARTITION BY movie_id, other_id ORDER BY pos) = 1),
stored AS (
    SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY pos) AS INTEGER) AS rank,
           other_id, sim FROM kept)"""

EVENTS = """
events AS (SELECT seq, user_id, movie_id, score FROM usable),
histories AS (
    SELECT seq, user_id, movie_id,
           list_reverse(list({'movie_id': movie_id, 'score': score}) OVER (
               PARTITION BY user_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) AS history
    FROM events),
cands AS (
    SELECT e.seq, e.user_id, s.rank, s.other_id AS candidate_id
    FROM events e JOIN stored s ON e.movie_id = s.movie_id WHERE s.rank <= 10),
hist_rows AS (
    SELECT seq, unnest(generate_series(1, len(history))) AS pos, unnest(history) AS h FROM histories),
evidence AS (
    SELECT c.seq, c.user_id, c.candidate_id, r.pos, r.h.movie_id AS movie_id, r.h.score AS score,
           s.sim
    FROM cands c JOIN hist_rows r ON c.seq = r.seq
    JOIN stored s ON s.movie_id = c.candidate_id AND s.other_id = r.h.movie_id
    WHERE s.sim > 0.3),
prios AS (
    SELECT seq, user_id, candidate_id,
           avg(sim * round(score, 2))
           + CASE WHEN count_if(score > 3) > 0 THEN log2(count_if(score > 3)) ELSE 0 END
           - CASE WHEN count_if(score <= 3) > 0 THEN log2(count_if(score <= 3)) ELSE 0 END AS priority
    FROM evidence GROUP BY seq, user_id, candidate_id)"""


def wide(prefix: str, value: str, n: int = 10, pad: str | None = None, suffix: str = "",
         rank_col: str = "rank") -> str:
    """SQL select-list spreading ranks 1..n of ``value`` over n columns."""
    cols = []
    for i in range(1, n + 1):
        expr = f"max(CASE WHEN {rank_col} = {i} THEN {value} END)"
        if pad is not None:
            expr = f"coalesce({expr}, {pad})"
        cols.append(f"CAST({expr} AS BIGINT) AS {prefix}{i}{suffix}")
    return ", ".join(cols)
