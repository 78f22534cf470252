-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec
SELECT product, current_price, pricing_action, change_pct, CAST(pricing_rule AS INTEGER) AS pricing_rule,
       suggested_price FROM dec
