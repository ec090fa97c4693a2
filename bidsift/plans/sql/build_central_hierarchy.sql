-- Rows of the three tables of the central hierarchy.
-- needs: central_award, sum_central, sum_central_unit
UNPIVOT (SELECT (SELECT count() FROM sum_central) AS "central orgs",
                (SELECT count() FROM central_award) AS "central_award rows",
                (SELECT count() FROM sum_central_unit) AS "org+subunit rows")
ON COLUMNS(*) INTO NAME metric VALUE v
