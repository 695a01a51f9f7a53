SELECT meter_id, mean_kwh, std_kwh, n_zero, n_days, kva, usage_type, std_kwh / nullif(mean_kwh, 0) AS cv,
       mean_kwh / nullif(kva, 0) AS kwh_per_kva, drop_ratio,
       mean_kwh / nullif(median(mean_kwh) OVER (PARTITION BY usage_type), 0) AS peer_ratio,
       coalesce(meter_id IN (SELECT meter_id FROM fraud_cases), false)::INT AS is_fraud
FROM {{meter_profiles}} JOIN meters USING (meter_id)
