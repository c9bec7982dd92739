SELECT region_filter, segment_filter, quarter_filter, 'cards' AS panel, kpi AS item,
    unnest(['value', 'delta']) AS field,
    unnest([
        CASE kpi
            WHEN 'revenue' THEN '₹' || round(current_value::DECIMAL(30, 6) * 0.00001, 1) || 'L'
            WHEN 'churn' THEN round(current_value::DECIMAL(38, 9), 1) || '%'
            ELSE if(kpi = 'aov', '₹', '') || format('{:,}', round(current_value::DECIMAL(38, 9))::BIGINT)
        END,
        if(delta < 0, '▼ ', '▲ ') || abs(delta) || '% vs LY'
    ]) AS label
FROM $slice_cards
UNION ALL
SELECT region_filter, segment_filter, quarter_filter, 'segments', segment,
    unnest(['name', 'customers', 'revenue', 'aov', 'orders', 'churn', 'share', 'band']),
    unnest([
        upper(left(segment, 1)) || substr(segment, 2),
        format('{:,}', customer_count),
        '₹' || round(revenue * 0.00001, 2) || 'L',
        '₹' || format('{:,}', aov),
        format('{:,}', order_count),
        if(churn_pct % 1 = 0, churn_pct::BIGINT::TEXT, churn_pct::TEXT) || '%',
        share_pct || '%',
        churn_band
    ])
FROM $slice_segments
