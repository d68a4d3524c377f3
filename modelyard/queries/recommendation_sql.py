"""DuckDB reference SQL for the ``recommendation`` queries that do not train a model.

Scores every user-title pair per model by brute force, to stay independent of the search under test.
"""


def _build_vectors_sql(
    cte_name: str, vector_table: str, id_column: str, id_table: str
) -> str:
    """Build CTEs that look up both models' embeddings by ID, with fallbacks for unknown IDs."""
    return f"""
    usable_{cte_name} AS (
        SELECT {id_column}, model, embedding::DOUBLE[] AS embedding FROM {vector_table}
        WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
    ), {cte_name} AS MATERIALIZED (
        SELECT ids.*, own.embedding IS NOT NULL AS known,
               coalesce(own.embedding, slot.embedding, repeat([0::DOUBLE], 32)) AS vector
        FROM (SELECT {id_column}, unnest(['champion', 'challenger']) AS model
              FROM (SELECT DISTINCT {id_column} FROM {id_table} WHERE {id_column} IS NOT NULL)) ids
        LEFT JOIN usable_{cte_name} own ON own.model = ids.model AND own.{id_column} = ids.{id_column}
        LEFT JOIN usable_{cte_name} slot ON slot.model = ids.model AND slot.{id_column} = '<unknown>'
    )"""


_SCORES_CTES = f"""
    {_build_vectors_sql("users", "user_vectors", "user_id", "movie_ratings")},
    {_build_vectors_sql("titles", "title_vectors", "movie_title", "movie_catalog")},
    scores AS (
        SELECT model, user_id, users.known, movie_title,
               list_inner_product(users.vector, titles.vector) AS score
        FROM users JOIN titles USING (model)
    )"""

# For each rating and model, count the catalog titles that outscore the rated title, capped at 100.
_RANKS_CTES = f"""{_SCORES_CTES},
    {_build_vectors_sql("rated", "title_vectors", "movie_title", "movie_ratings")},
    leaders AS (SELECT model, user_id, max(score, 100) AS top FROM scores GROUP BY ALL),
    places AS (
        SELECT model, rating_date, coalesce(len([s FOR s IN top IF s > own]), 0) AS n_better
        FROM (SELECT model, user_id, rating_date,
                     list_inner_product(users.vector, rated.vector) AS own
              FROM movie_ratings JOIN users USING (user_id) JOIN rated USING (model, movie_title))
        LEFT JOIN leaders USING (model, user_id)
    )"""

TOP_CANDIDATES = f"""
    WITH {_SCORES_CTES}
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_title)::INT AS rank,
           movie_title, score, known AS known_user
    FROM scores WHERE model = 'champion' QUALIFY rank <= 5
"""

_PRODUCT_COLUMNS = ", ".join(
    f"max(movie_title) FILTER (rank = {i}) AS product_{i}" for i in range(1, 6)
)
TOP_CANDIDATES_WIDE = f"""
    SELECT user_id, {_PRODUCT_COLUMNS}
    FROM (SELECT DISTINCT user_id FROM movie_ratings WHERE user_id IS NOT NULL)
    LEFT JOIN ({TOP_CANDIDATES}) USING (user_id) GROUP BY user_id
"""

RETRIEVAL_HIT_RATES = f"""
    WITH {_RANKS_CTES}
    SELECT model, k, count(n_better) AS n_ratings, count(*) FILTER (n_better < k) AS hits,
           hits / nullif(n_ratings, 0) AS hit_rate
    FROM (SELECT model, unnest([1, 5, 10, 50, 100]) AS k
          FROM (SELECT unnest(['champion', 'challenger']) AS model))
    LEFT JOIN places USING (model) GROUP BY model, k
"""

RETRIEVAL_CHAMPION_CHALLENGER = f"""
    WITH {_RANKS_CTES}, days AS (
        SELECT model, rating_date, count(*) AS n_ratings,
               [{", ".join(f"count(*) FILTER (n_better < {k})" for k in (1, 5, 10, 50, 100))}] AS h
        FROM places WHERE rating_date IS NOT NULL GROUP BY model, rating_date
    )
    SELECT rating_date, a.n_ratings, a.h AS challenger_hits, b.h AS champion_hits,
           if({" AND ".join(f"a.h[{i}] >= b.h[{i}]" for i in range(1, 6))},
              'challenger', 'champion') AS best_model
    FROM days a JOIN days b USING (rating_date)
    WHERE a.model = 'challenger' AND b.model = 'champion'
"""

VOCABULARY_LOOKUP = """
    WITH users AS (
        SELECT user_id, row_number() OVER (ORDER BY user_id) AS i FROM movie_ratings
        WHERE user_id IS NOT NULL AND rating_date < DATE '2022-06-28' GROUP BY user_id
    ), titles AS (
        SELECT movie_title, row_number() OVER (ORDER BY movie_title) AS i FROM movie_catalog
        WHERE movie_title IS NOT NULL GROUP BY movie_title
    )
    SELECT rating_id, coalesce(users.i, 0) AS user_index, coalesce(titles.i, 0) AS title_index
    FROM movie_ratings LEFT JOIN users USING (user_id) LEFT JOIN titles USING (movie_title)
"""

UNKNOWN_USER_FALLBACK = """
    WITH popular AS (
        SELECT movie_title, count(rating_id) AS n_ratings,
               row_number() OVER (ORDER BY n_ratings DESC, movie_title)::INT AS rank
        FROM (SELECT DISTINCT movie_title FROM movie_catalog WHERE movie_title IS NOT NULL)
        LEFT JOIN movie_ratings USING (movie_title) GROUP BY movie_title QUALIFY rank <= 5
    )
    SELECT user_id, entry.rank, entry.movie_title, entry.n_ratings FROM (
        SELECT user_id, unnest((SELECT list(popular) FROM popular)) AS entry
        FROM (SELECT user_id FROM movie_ratings WHERE user_id IS NOT NULL
              EXCEPT SELECT user_id FROM user_vectors WHERE model = 'champion'))
"""

RATING_ERROR = """
    WITH usable AS (
        SELECT rating_date, movie_title, user_rating FROM movie_ratings
        WHERE rating_date IS NOT NULL AND movie_title IS NOT NULL AND isfinite(user_rating)
    ), earlier AS (
        SELECT d.rating_date, u.movie_title, sum(u.user_rating) AS total, count(*) AS n
        FROM (SELECT DISTINCT rating_date FROM usable) d
        JOIN usable u ON u.rating_date < d.rating_date GROUP BY ALL
    ), predicted AS (
        SELECT rating_date, user_rating, total / n AS title_mean, overall_mean
        FROM usable LEFT JOIN earlier USING (rating_date, movie_title)
        JOIN (SELECT rating_date, sum(total) / sum(n) AS overall_mean FROM earlier GROUP BY ALL)
        USING (rating_date)
    )
    SELECT rating_date, count(*) AS n_ratings, count(*) - count(title_mean) AS n_unseen,
           avg((user_rating - coalesce(title_mean, overall_mean)) ** 2) AS mse, sqrt(mse) AS rmse
    FROM predicted GROUP BY rating_date
"""
