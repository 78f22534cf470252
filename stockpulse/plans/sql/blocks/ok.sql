SELECT s.* FROM what_if_scenarios s JOIN rej USING (scenario_id) WHERE rej.reason IS NULL
