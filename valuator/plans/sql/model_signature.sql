-- Declared inputs and output of every stored version.
SELECT name, version, string_agg(feature || ' ' || input_type, ', ' ORDER BY position) AS inputs,
       'predicted_price double' AS output, CAST(count(*) AS INTEGER) AS n_inputs
FROM (SELECT DISTINCT name, version, position, feature, input_type FROM model_inputs)
GROUP BY name, version
