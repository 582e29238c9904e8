-- Whether each cleaned row has a loss on or after its start.
SELECT policy_id, loss_after_start, if(loss_after_start >= 0, 1, 0) AS loss_not_before_start
FROM ${day_difference}
