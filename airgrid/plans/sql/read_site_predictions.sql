SELECT DISTINCT run_id, model, pollutant, site_code, ts, split, actual, predicted
FROM stored_predictions
WHERE model = 'random_forest' AND pollutant = '88101' AND site_code = 'Varendia_Holloway_7.0'
