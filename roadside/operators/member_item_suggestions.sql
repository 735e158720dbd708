-- Five unbought items per member, by similarity to the items bought; the most popular items for members without any.
WITH bought AS (
    SELECT DISTINCT h.customer_id, d.menu_item_id AS item
    FROM order_detail d JOIN order_header h USING (order_id)
    WHERE d.quantity > 0 AND d.menu_item_id IN (SELECT menu_item_id FROM menu)
      AND h.customer_id IN (SELECT customer_id FROM customer_loyalty)
), buyers AS (
    SELECT item, count(*) AS n FROM bought GROUP BY item
), alike AS (
    SELECT a.item AS bought, b.item, floor(count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) * 1e6)::BIGINT AS similarity
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item <> b.item
    JOIN buyers x ON x.item = a.item JOIN buyers y ON y.item = b.item
    GROUP BY a.item, b.item
    QUALIFY row_number() OVER (PARTITION BY a.item ORDER BY similarity DESC, b.item) <= 20
), scored AS (
    SELECT m.customer_id, s.item, sum(similarity) AS score,
           first(s.bought ORDER BY similarity DESC, s.bought) AS because_of
    FROM bought m JOIN alike s ON s.bought = m.item
    WHERE (m.customer_id, s.item) NOT IN (SELECT customer_id, item FROM bought)
    GROUP BY ALL
), ranked AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item) AS rank,
           item, score / 1e6 AS score, because_of
    FROM scored QUALIFY rank <= 5
    UNION ALL
    SELECT customer_id, rank, item, NULL, NULL
    FROM customer_loyalty, (SELECT item, row_number() OVER (ORDER BY n DESC, item) AS rank FROM buyers QUALIFY rank <= 5)
    WHERE customer_id NOT IN (SELECT customer_id FROM bought)
)
SELECT customer_id, rank, item AS menu_item_id, menu_item_name, score, because_of
FROM ranked JOIN (SELECT menu_item_id, min(menu_item_name) AS menu_item_name FROM menu GROUP BY ALL) ON menu_item_id = item
