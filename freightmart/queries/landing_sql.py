"""DuckDB reference SQL used by the tests to verify the ``landing`` queries. Workbook parsing has no SQL equivalent."""

ROUTE_LANDING_EVENTS = """
    WITH paths AS (
        SELECT DISTINCT event_id, object_name, string_split(object_name, '/') AS piece,
            len(piece) = 3 AND piece[1] = 'landing' AND ends_with(object_name, '.xlsx') AS well_formed,
            well_formed AND piece[2] IN ('rail', 'road_uk', 'road_eu') AS accepted
        FROM landing_events
    )
    SELECT event_id, object_name, 'OK' AS status, NULL::VARCHAR AS reason, piece[2] AS feed, piece[3] AS file_name,
        'raw_' || piece[2] AS raw_table
    FROM paths WHERE accepted
    UNION ALL BY NAME
    SELECT event_id, object_name, 'SKIPPED' AS status,
        if(well_formed, 'Feed not in allowed list: ' || piece[2],
            'Object path does not match landing feed file pattern: ' || object_name) AS reason
    FROM paths WHERE NOT accepted"""
