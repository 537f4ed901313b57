SELECT 'titles' AS table_name, count(*) AS row_count FROM title_basics
UNION ALL SELECT 'versions', count(*) FROM title_akas
UNION ALL SELECT 'ratings', count(*) FROM title_ratings
UNION ALL SELECT 'crew', count(*) FROM title_crew
UNION ALL SELECT 'persons', count(*) FROM name_basics
UNION ALL SELECT 'episodes', count(*) FROM title_episode
UNION ALL SELECT 'word_index', count(*) FROM wi
UNION ALL SELECT 'known_for_title', count(*) FROM ${build_known_for}
UNION ALL SELECT 'professions', count(*) FROM ${build_professions}
UNION ALL SELECT 'participates_in_title', count(*) FROM ${merged_credits}
UNION ALL SELECT 'person_profession', count(*) FROM ${build_person_professions}
UNION ALL SELECT 'genres', count(DISTINCT genre) FROM ${build_title_genres}
UNION ALL SELECT 'title_genre', count(*) FROM ${build_title_genres}
UNION ALL SELECT 'title_extras', count(*) FROM ${build_title_extras}
UNION ALL SELECT 'person_ratings', count(weighted_rating) FROM ${person_ratings}
