"""DuckDB SQL reference queries for :mod:`riskloom.plans.splits`."""

CLASS_BALANCE_WEIGHTS = """
WITH classes AS (SELECT target, count(*) AS n_rows FROM application_train GROUP BY target)
SELECT *, n_rows / sum(n_rows) OVER () AS share,
       sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS balanced_weight,
       if(target = 1, sum(if(target = 0, n_rows, 0)) OVER () / n_rows, 1) AS boosting_weight
FROM classes"""
