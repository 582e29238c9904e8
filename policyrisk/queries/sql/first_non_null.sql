-- The prepared table collapsed to one row per policy.
FROM ${policy_first_values}
