WITH once AS (SELECT DISTINCT line_id, cust_id, epoch, amount FROM valid_sales)
SELECT refund.*, sale.line_id AS sale_line_id, sale.epoch AS sale_epoch
FROM (SELECT * FROM once WHERE amount < 0) refund
LEFT JOIN once sale ON sale.cust_id = refund.cust_id AND sale.amount = -CAST(refund.amount AS BIGINT)
                   AND sale.epoch BETWEEN refund.epoch - 2592000 AND refund.epoch
QUALIFY row_number() OVER (PARTITION BY refund.line_id ORDER BY sale.epoch DESC, sale.line_id DESC) = 1
