SELECT row_number() OVER (ORDER BY measured_at DESC, metric_id DESC) AS position,
    metric_name, metric_value, measured_at
FROM consumer_metrics
QUALIFY position <= 50
