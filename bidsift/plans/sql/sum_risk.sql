-- Awards per risk score.
-- needs: flag_award
SELECT risk_score, count() AS n_awards FROM flag_award GROUP BY ALL
