-- Rows of the three tables of the state hierarchy.
-- needs: state_award, sum_state, sum_state_unit
UNPIVOT (SELECT (SELECT count() FROM sum_state) AS states, (SELECT count() FROM state_award) AS "state_award rows",
                (SELECT count() FROM sum_state_unit) AS "state+unit rows")
ON COLUMNS(*) INTO NAME metric VALUE v
