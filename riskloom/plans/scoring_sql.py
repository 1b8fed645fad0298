"""DuckDB SQL reference queries for :mod:`riskloom.plans.scoring`."""

from riskloom.plans.common_sql import pretrained_model_ctes

SCORE_WITH_SAVED_MODEL = f"""
WITH {pretrained_model_ctes("new_applications", "submission_id")}
SELECT submission_id, sk_id_curr, probability_default, decision
FROM new_applications JOIN chances USING (submission_id)"""
