SELECT c.*, profession, profession_id
FROM ${merged_credits} AS c
LEFT JOIN ${build_professions} AS p ON profession = category
