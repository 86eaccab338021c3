-- uses: sales
SELECT is_test, row_id,
       CASE WHEN regexp_matches(name, '디에이치|아크로|써밋|트리마제|르엘|푸르지오써밋|위브더제니스', 'i') THEN '하이엔드'
            WHEN regexp_matches(builder, '삼성|현대|대우|대림|GS|지에스|포스코|롯데|SK|에스케이|한화', 'i') THEN '프리미엄'
            ELSE '기타' END AS brand_tier
FROM sales
