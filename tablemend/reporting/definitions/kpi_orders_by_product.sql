-- Invoiced sales of each product by market. A customer is a business (b2b) if it or its direct parent is a firm.
-- Lines are summed per entry and product first, which turns the counts of distinct entries into plain counts.
WITH sold AS (
    SELECT move_id, product_id, sum(price_subtotal) AS amount
    FROM {account_move_line}
    WHERE display_type = 'product' AND product_id IS NOT NULL AND price_subtotal IS NOT NULL
    GROUP BY ALL
)
SELECT
    entry.company_id,
    sold.product_id,
    entry.market,
    count_if(entry.move_type = 'out_invoice') AS orders,
    count_if(entry.move_type = 'out_refund') AS refunds,
    CAST(sum(if(entry.move_type = 'out_refund', -sold.amount, sold.amount)) AS DECIMAL(30, 6)) AS net_amount
FROM {customer_entries} AS entry
JOIN sold ON sold.move_id = entry.id
GROUP BY ALL
