SELECT DISTINCT nconst, profession, profession_id FROM ${build_credits} WHERE profession IS NOT NULL
