SELECT count(*) AS labelled, count(rule) AS caught, count(*) FILTER (rule = error_label) AS same_rule,
    caught / nullif(labelled, 0) AS joint_recall, same_rule / nullif(caught, 0) AS attribution_accuracy
FROM accepted_lines LEFT JOIN weight_overcharges USING (invoice_line_id)
WHERE error_label IN ('dim_misapplication', 'weight_discrepancy')
