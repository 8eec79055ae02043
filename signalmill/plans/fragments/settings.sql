-- The settings in force for each signal.
SELECT
    controller,
    coalesce(node.namespace_index, 2) AS namespace_index,
    node.route_name AS route_name,
    coalesce(site, 'Unknown') AS site,
    node.browse_name AS browse_name,
    'ns=' || coalesce(node.namespace_index, 2) || ';s=' || node.route_name AS node_id,
    coalesce(node.update_interval_ms, 1000) AS update_interval_ms,
    coalesce(node.variation_threshold, 0.05) AS variation_threshold,
    coalesce(node.is_run_status, false) AS is_run_status,
    if(node.is_run_status, 'Boolean', 'Float') AS data_type,
    coalesce(node.tier, '1M') AS tier,
    coalesce(node.publish_all, false) AS publish_all
FROM (SELECT *, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place FROM controller_config)
WHERE controller IS NOT NULL AND node.route_name IS NOT NULL AND node.browse_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY controller, coalesce(node.namespace_index, 2), node.route_name
    ORDER BY entry_no, place
) = 1
