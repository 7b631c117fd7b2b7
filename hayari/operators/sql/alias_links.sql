-- One title per alias.
SELECT alias, min(title) AS title FROM aliases WHERE title <> alias GROUP BY alias
