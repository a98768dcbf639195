-- uses: features_as_of, numeric_values, category_values
WITH RECURSIVE tree_nodes AS (
    SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees
), inputs AS (
    SELECT customer_unique_id, feature, value, NULL::VARCHAR AS label FROM numeric_values WHERE side = 'current'
    UNION ALL SELECT customer_unique_id, feature, NULL, category FROM category_values WHERE side = 'current'
), walk AS (
    SELECT customer_unique_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node FROM features_as_of
    UNION ALL
    SELECT customer_unique_id, tree_id, if(value <= threshold OR label = category, yes_node, no_node)
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN inputs USING (customer_unique_id, feature)
)
SELECT customer_unique_id, sum(leaf_value) AS log_odds, 1 / (1 + exp(-log_odds)) AS churn_probability,
       (churn_probability > 0.5)::INT AS is_churn
FROM walk JOIN tree_nodes USING (tree_id, node)
GROUP BY customer_unique_id
