-- Every detail page of both feeds, with its blob only if that is one complete JSON object.
SELECT feed, internal_id, if(try(json_type(details_json)) = 'OBJECT', details_json, NULL) AS page
FROM (SELECT 'award' AS feed, internal_id, details_json FROM award_details
      UNION ALL
      SELECT 'notice', internal_id, details_json FROM notice_details)
