SELECT tconst, awards, poster, plot FROM omdb_data WHERE tconst IN (SELECT tconst FROM title_basics)
