-- Reference (DuckDB) statement of the clean film table over a view named movie_docs.
-- It restates parsing, flattening, typing, validity and de-duplication
-- independently of the Spark code, for tests that compare the two.
WITH
docs AS (
    SELECT DISTINCT doc_id, movie_id, fetched_at, attempt_id, body FROM movie_docs
),
readable AS (
    SELECT * FROM docs
    WHERE body IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
),
lists AS (
    SELECT
        doc_id, movie_id, fetched_at, body,
        CASE json_type(body, '$.id')
            WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT)
            WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(body, '$.id') AS DOUBLE)) AS BIGINT)
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT)
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT)
        END AS id,
        CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title') END AS title,
        CASE WHEN json_type(body, '$.tagline') = 'VARCHAR' THEN json_extract_string(body, '$.tagline') END AS tagline,
        CASE WHEN json_type(body, '$.release_date') = 'VARCHAR' THEN json_extract_string(body, '$.release_date') END AS release_date,
        CASE WHEN json_type(body, '$.status') = 'VARCHAR' THEN json_extract_string(body, '$.status') END AS status,
        CASE WHEN json_type(body, '$.original_language') = 'VARCHAR' THEN json_extract_string(body, '$.original_language') END AS original_language,
        CASE WHEN json_type(body, '$.overview') = 'VARCHAR' THEN json_extract_string(body, '$.overview') END AS overview,
        CASE WHEN json_type(body, '$.poster_path') = 'VARCHAR' THEN json_extract_string(body, '$.poster_path') END AS poster_path,
        json_extract_string(body, '$.budget') AS budget,
        json_extract_string(body, '$.revenue') AS revenue,
        json_extract_string(body, '$.runtime') AS runtime,
        json_extract_string(body, '$.popularity') AS popularity,
        json_extract_string(body, '$.vote_average') AS vote_average,
        json_extract_string(body, '$.vote_count') AS vote_count,
        CASE WHEN json_type(body, '$.belongs_to_collection') = 'OBJECT'
             THEN json_extract_string(body, '$.belongs_to_collection.name') END AS belongs_to_collection,
        CASE WHEN json_type(body, '$.genres') = 'ARRAY' THEN json_extract(body, '$.genres[*]') END AS genres_l,
        CASE WHEN json_type(body, '$.production_companies') = 'ARRAY' THEN json_extract(body, '$.production_companies[*]') END AS companies_l,
        CASE WHEN json_type(body, '$.production_countries') = 'ARRAY' THEN json_extract(body, '$.production_countries[*]') END AS countries_l,
        CASE WHEN json_type(body, '$.spoken_languages') = 'ARRAY' THEN json_extract(body, '$.spoken_languages[*]') END AS languages_l,
        CASE WHEN json_type(body, '$.credits') = 'OBJECT' AND json_type(body, '$.credits.cast') = 'ARRAY'
             THEN json_extract(body, '$.credits.cast[*]') END AS cast_l,
        CASE WHEN json_type(body, '$.credits') = 'OBJECT' AND json_type(body, '$.credits.crew') = 'ARRAY'
             THEN json_extract(body, '$.credits.crew[*]') END AS crew_l
    FROM readable
),
flat AS (
    SELECT
        doc_id, fetched_at, id, title, tagline, release_date, status, original_language,
        budget, revenue, runtime, popularity, vote_average, vote_count, overview, poster_path,
        belongs_to_collection,
        NULLIF(array_to_string(list_filter(list_transform(genres_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name') END), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS genres,
        NULLIF(array_to_string(list_filter(list_transform(companies_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name') END), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS production_companies,
        NULLIF(array_to_string(list_filter(list_transform(countries_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name') END), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS production_countries,
        NULLIF(array_to_string(list_filter(list_transform(languages_l, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name') END), lambda n: n IS NOT NULL AND n <> ''), '|'), '') AS spoken_languages,
        CASE WHEN len(cast_l) > 0 THEN array_to_string(list_filter(list_transform(cast_l[1:10], lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name') END), lambda n: n IS NOT NULL AND n <> ''), '|') END AS "cast",
        CAST(coalesce(len(cast_l), 0) AS INTEGER) AS cast_size,
        NULLIF(array_to_string(list_transform(list_filter(crew_l, lambda e: json_type(e) = 'OBJECT' AND json_extract_string(e, '$.job') = 'Director' AND json_extract_string(e, '$.name') IS NOT NULL AND json_extract_string(e, '$.name') <> ''), lambda e: json_extract_string(e, '$.name')), '|'), '') AS director,
        CAST(coalesce(len(crew_l), 0) AS INTEGER) AS crew_size
    FROM lists
),
numbers AS (
    SELECT *,
        CASE WHEN isfinite(TRY_CAST(budget AS DOUBLE)) THEN TRY_CAST(budget AS DOUBLE) END AS budget_d,
        CASE WHEN isfinite(TRY_CAST(revenue AS DOUBLE)) THEN TRY_CAST(revenue AS DOUBLE) END AS revenue_d,
        CASE WHEN isfinite(TRY_CAST(runtime AS DOUBLE)) THEN TRY_CAST(runtime AS DOUBLE) END AS runtime_d,
        CASE WHEN isfinite(TRY_CAST(vote_count AS DOUBLE)) THEN TRY_CAST(vote_count AS DOUBLE) END AS vote_count_d,
        CASE WHEN isfinite(TRY_CAST(vote_average AS DOUBLE)) THEN TRY_CAST(vote_average AS DOUBLE) END AS vote_average_d,
        CASE WHEN isfinite(TRY_CAST(popularity AS DOUBLE)) THEN TRY_CAST(popularity AS DOUBLE) END AS popularity_d
    FROM flat
),
clean_values AS (
    SELECT
        doc_id, fetched_at, status, id, title,
        CASE WHEN trim(tagline, ' ') <> '' AND lower(tagline) <> 'no data' THEN tagline END AS tagline,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
        genres, belongs_to_collection, original_language,
        CAST(round(TRY_CAST(CAST(NULLIF(budget_d, 0) / 1000000.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS budget_musd,
        CAST(round(TRY_CAST(CAST(NULLIF(revenue_d, 0) / 1000000.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS revenue_musd,
        production_companies, production_countries,
        CASE WHEN vote_count_d > -2147483649 AND vote_count_d < 2147483648 THEN CAST(trunc(vote_count_d) AS INTEGER) END AS vote_count,
        vote_average_d AS vote_average,
        popularity_d AS popularity,
        NULLIF(CASE WHEN runtime_d > -2147483649 AND runtime_d < 2147483648 THEN CAST(trunc(runtime_d) AS INTEGER) END, 0) AS runtime,
        CASE WHEN trim(overview, ' ') <> '' AND lower(overview) <> 'no data' THEN overview END AS overview,
        spoken_languages, poster_path, "cast", cast_size, director, crew_size
    FROM numbers
),
clean_movies AS (
    SELECT id, title, tagline, release_date, genres, belongs_to_collection, original_language,
           budget_musd, revenue_musd, production_companies, production_countries, vote_count,
           vote_average, popularity, runtime, overview, spoken_languages, poster_path, "cast",
           cast_size, director, crew_size
    FROM clean_values
    WHERE id IS NOT NULL AND title IS NOT NULL AND trim(title, ' ') <> '' AND status = 'Released'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, fetched_at DESC, doc_id DESC) = 1
)
