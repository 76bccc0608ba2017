WITH staged(name, numbers, text) AS (
    SELECT 'item_branch', []::BIGINT[], concat(iblitm, ibmcu, ibsrp3, ibstkt) FROM item_branch
    WHERE starts_with(trim(ibmcu, ' '), 'CN') AND trim(ibstkt, ' ') <> 'D'
    UNION ALL SELECT 'base_price', [bpcgid, bpuprc, bpeftj, bpexdj, bpupmj], bplitm FROM base_price
    WHERE bpcgid = 20316 AND 121166 BETWEEN bpupmj AND bpexdj
    UNION ALL SELECT 'address_book', [aban8, aban81], abat1 FROM address_book
    WHERE aban8 = 90714 OR aban8 IN (SELECT st FROM ship_to)
    UNION ALL SELECT 'quote_customer', [kc56qtno, kcshan], kc56qttype FROM quote_customer
    WHERE trim(kc56qttype, ' ') IN ('F', 'E', 'D', 'P')
    UNION ALL SELECT 'quote_header', [q456qtno], concat(q456qttype, q456qtstat, q4ctr) FROM quote_header
    WHERE trim(q456qttype, ' ') IN ('F', 'E', 'D', 'P') AND trim(q4ctr, ' ') = 'CN'
    UNION ALL
    SELECT 'quote_line', [q556qtno, q5qty, q5adpe, q556num1, q5eftj, q5efdj, q5upmj, q5upmt],
           concat(q556qttype, q5litm, q5ittp, q5ctr)
    FROM quote_line
    WHERE trim(q556qttype, ' ') IN ('F', 'E', 'D', 'P') AND trim(q5ctr, ' ') = 'CN'
      AND (q5efdj >= 121166 OR q5upmj > 121160 OR q5upmj = 121160 AND q5upmt >= 120000)
)
SELECT table_name, count(name) AS row_count, coalesce(sum(list_sum(numbers)), 0)::DECIMAL(38, 0) AS number_sum,
       coalesce(sum(length(text)), 0)::BIGINT AS text_length
FROM unnest([
    'item_branch', 'base_price', 'address_book', 'quote_customer', 'quote_header', 'quote_line'
]) AS names(table_name)
LEFT JOIN staged ON name = table_name
GROUP BY table_name
