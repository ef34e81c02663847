SELECT portal_id, family, problem IS NULL AS ok, problem FROM (
  SELECT portal_id, family, CASE
    WHEN family IS NULL OR family NOT IN ('citizenspace', 'engagementhq') THEN 'family'
    WHEN NOT coalesce(regexp_full_match(portal, 'https://[^/?#\s]+'), false) THEN 'origin'
    WHEN NOT coalesce(starts_with(feed_url, portal || '/'), false) THEN 'feed_url'
    WHEN family = 'engagementhq' AND (token_scope IS NULL OR NOT starts_with(token_scope, portal || '/')) THEN 'scope'
    WHEN family = 'citizenspace' AND token_scope IS NOT NULL THEN 'scope'
  END AS problem FROM portals)
